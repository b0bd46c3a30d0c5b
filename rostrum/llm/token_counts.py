"""Exact token counting with a fast path for single-token strings.

A string in the vocabulary does not necessarily encode to one token, since the BPE merges may
segment it differently. Each vocabulary string is therefore encoded on its own first. Pre-tokens
that match a verified single-token string count as one, and only the rest go through BPE merging.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rostrum.llm.arrays import split_batches_by_bytes
from rostrum.llm.bpe import ID_BYTES, encode_pre_tokens
from rostrum.llm.frames import valid_text
from rostrum.llm.pre_tokens import PreTokenizer
from rostrum.llm.vocabulary import Vocabulary


def find_single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token as a pre-token."""
    strings = vocabulary.tokens.filter(pc.not_equal(vocabulary.tokens, b""))
    encoded = encode_pre_tokens(strings, vocabulary)
    return strings.filter(pc.equal(pc.binary_length(encoded), ID_BYTES))


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document's full ``text``.

    No special tokens are added; one that appears in the text counts as a single token. Null or
    empty text has zero tokens. Rows are counted independently, including duplicates and rows with
    a null id. Other columns are ignored. Does not shuffle.
    """
    single_token_strings = find_single_token_strings(vocabulary)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(vocabulary.special_ids)
        for batch in split_batches_by_bytes(batches, "text"):
            n_tokens = np.zeros(len(batch), np.int64)
            for pre_tokens in pre_tokenizer.split(batch["text"]):
                counts = np.ones(len(pre_tokens.distinct), np.int32)
                unmatched_idx = pc.indices_nonzero(
                    pc.invert(pc.is_in(pre_tokens.distinct, single_token_strings))
                )
                encoded = encode_pre_tokens(
                    pre_tokens.distinct.take(unmatched_idx), vocabulary
                )
                counts[unmatched_idx.to_numpy()] = (
                    pc.binary_length(encoded).to_numpy() // ID_BYTES
                )
                n_tokens += pre_tokens.sum_by_text(counts)
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    texts = documents.select(col("doc_id").cast("bigint"), valid_text().alias("text"))
    return texts.mapInArrow(
        count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
