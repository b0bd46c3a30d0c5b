"""Byte-level BPE encoding and decoding, using forced-boundary splitting to encode.

Two bytes that are not adjacent in any vocabulary token can never be merged, so text can be split
between them before merging. These splits, together with pre-token boundaries, produce short
fragments that are encoded independently in one vectorized batch and then concatenated.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers.
Trainers read this format directly, and Spark can measure, slice and hash it without a Python UDF.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from rostrum.functions.keys import quoted
from rostrum.llm.arrays import flatten, split_batches_by_bytes, unflatten
from rostrum.llm.frames import valid_text
from rostrum.llm.pre_tokens import PreTokenizer
from rostrum.llm.vocabulary import Vocabulary

ID_BYTES = 4
_ID_TYPE = "<u4"
_NO_MERGE = np.iinfo(np.int32).max
_MAX_CACHE_BYTES = 12 << 20


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` without truncation and return ``doc_id`` and ``ids``.

    The ids match those of the ``tokenizers`` library. No special tokens are added, but a special
    token's string in the text is encoded as that token. Null or empty text produces no ids. Each
    row is encoded independently, including duplicates and rows with a null ``doc_id``. Other
    columns are dropped. No shuffle is needed.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(vocabulary.special_ids)
        cache = PreTokenCache(vocabulary)
        for batch in split_batches_by_bytes(batches, "text"):
            chunks = [np.empty(0, np.uint8)]
            sizes = np.zeros(len(batch), np.int64)
            for pre_tokens in pre_tokenizer.split(batch["text"]):
                encoded = cache.encode(pre_tokens.distinct)
                chunks.append(flatten(encoded.take(pre_tokens.sequence))[0])
                sizes += pre_tokens.sum_by_text(pc.binary_length(encoded).to_numpy())
            ids = unflatten(
                np.concatenate(chunks), np.concatenate([[0], sizes.cumsum()])
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    texts = documents.select(col("doc_id").cast("bigint"), valid_text().alias("text"))
    return texts.mapInArrow(encode_batches, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    As in ``tokenizers``, unknown ids are skipped and invalid UTF-8 becomes U+FFFD. Null ids decode
    to an empty string. Other columns pass through, but an existing ``text`` column is replaced.
    """
    other_columns = encoded.drop("text", "ids").columns
    passthrough = [
        col(quoted(name)).alias(f"other_{i}") for i, name in enumerate(other_columns)
    ]
    df = encoded.select(*passthrough, coalesce("ids", lit(b"")).alias("ids"))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.concat_arrays([vocabulary.tokens, pa.array([b""])])
        for batch in split_batches_by_bytes(batches, "ids"):
            packed, offsets = flatten(batch["ids"])
            data, starts = flatten(
                tokens.take(np.minimum(packed.view(_ID_TYPE), len(tokens) - 1))
            )
            text_bytes = unflatten(data, starts[offsets // ID_BYTES]).to_pylist()
            texts = pa.array(
                [raw.decode(errors="replace") for raw in text_bytes], pa.string()
            )
            yield batch.append_column("text", texts).drop_columns("ids")

    schema = df.withColumn("text", lit("")).drop("ids").schema
    return df.mapInArrow(decode_batches, schema).toDF(*other_columns, "text")


def count_ids(ids: Column | str) -> Column:
    """Count the token ids in a packed binary value."""
    return (octet_length(ids) / ID_BYTES).cast("bigint")


class PreTokenCache:
    """Per-task cache of encoded pre-tokens. Past ``max_bytes``, only the latest batch is kept."""

    def __init__(self, vocabulary: Vocabulary, max_bytes: int = _MAX_CACHE_BYTES):
        self._vocabulary = vocabulary
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode ``pre_tokens``, calling :func:`encode_pre_tokens` only for cache misses."""
        indices = pc.index_in(pre_tokens, self._words).fill_null(-1).to_numpy()
        is_miss = indices < 0
        indices = np.where(is_miss, len(self._words) - 1 + is_miss.cumsum(), indices)
        if len(misses := pre_tokens.filter(is_miss)):
            self._words = pa.concat_arrays([self._words, misses])
            self._ids = pa.concat_arrays(
                [self._ids, encode_pre_tokens(misses, self._vocabulary)]
            )
        encoded = self._ids.take(indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = pre_tokens, encoded
        return encoded


def encode_pre_tokens(pre_tokens: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each pre-token: split at forced boundaries, apply merges, then concatenate the ids."""
    data, offsets = flatten(pre_tokens)
    is_end = np.ones(len(data), bool)
    is_end[:-1] = ~vocabulary.joinable[data[:-1], data[1:]]
    is_end[offsets[1:] - 1] = True
    ids = _merge_fragments(vocabulary.byte_ids[data], is_end, vocabulary)

    for special_token, special_id in vocabulary.special_ids.items():
        for i in pc.indices_nonzero(pc.equal(pre_tokens, special_token)).to_pylist():
            ids[offsets[i] : offsets[i + 1]] = [special_id] + [-1] * (
                len(special_token) - 1
            )
    token_starts = np.flatnonzero(ids >= 0)
    return unflatten(
        ids[token_starts].astype(_ID_TYPE), token_starts.searchsorted(offsets)
    )


def _merge_fragments(
    symbols: np.ndarray, is_end: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Apply BPE merges and return the id of the token starting at each byte, or -1 if none does.

    ``is_end`` marks the last byte of each fragment. Each pass applies the lowest-rank merge in
    every fragment and removes fragments with no remaining merges from the working set.
    """
    ids = np.full(len(symbols), -1, np.int32)
    offsets = np.arange(len(symbols), dtype=np.int32)
    ranks = np.full(len(symbols), -1, np.int32)
    while len(symbols):
        ends = np.flatnonzero(is_end) + 1
        ranks[ends - 1] = _NO_MERGE
        unranked = np.flatnonzero(ranks < 0)
        ranks[unranked] = _lookup_merge_ranks(
            symbols[unranked], symbols[unranked + 1], vocabulary
        )

        sizes = np.diff(ends, prepend=0)
        min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - sizes), sizes)
        is_active = min_ranks != _NO_MERGE
        finished = np.flatnonzero(~is_active)
        ids[offsets[finished]] = symbols[finished]

        left_idx = np.flatnonzero(is_active & (ranks == min_ranks))
        # For overlapping pairs, as in "aaaa", merge every other occurrence starting from the left.
        run_starts = np.maximum.accumulate(
            np.where(np.diff(left_idx, prepend=-2) > 1, left_idx, 0)
        )
        left_idx = left_idx[(left_idx - run_starts) & 1 == 0]
        symbols[left_idx] = vocabulary.merged_ids[ranks[left_idx]]
        is_end[left_idx] = is_end[left_idx + 1]
        ranks[left_idx] = ranks[left_idx - 1] = -1
        is_active[left_idx + 1] = False
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        is_end = is_end[active]
        ranks = ranks[active]
        offsets = offsets[active]
    return ids


def _lookup_merge_ranks(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    pairs = pa.array(
        left.astype(np.int64) * len(vocabulary.tokens) + right
    ).dictionary_encode()
    keys = pairs.dictionary.to_numpy()
    idx = vocabulary.pair_keys.searchsorted(keys) % len(vocabulary.pair_keys)
    ranks = np.where(
        vocabulary.pair_keys[idx] == keys, vocabulary.pair_ranks[idx], _NO_MERGE
    )
    return ranks[pairs.indices.to_numpy()]
