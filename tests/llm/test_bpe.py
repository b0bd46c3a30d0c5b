"""Tests for BPE encoding, decoding and token counting, with ``tokenizers`` as the reference."""

import json
import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rostrum.llm import bpe, jobs
from rostrum.llm.pre_tokens import PreTokenizer
from rostrum.llm.token_counts import count_tokens, find_single_token_strings
from rostrum.llm.vocabulary import load_vocabulary
from tests.llm.support import (
    documents,
    generate_prose,
    sample_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, physical_plan

SPECIAL_TOKEN = "<|endoftext|>"
TEXT_FRAGMENTS = [*"ab'stredvml09!.é漢🙂²  \n\t\r\x00\x1c\x85\xa0\u2003\u3000"]
TEXT_FRAGMENTS += ["'ll", "'re", SPECIAL_TOKEN, "<|end"]
TEXTS = st.one_of(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), st.text()
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "  \n"),
    (4, f"It's  over.{SPECIAL_TOKEN} {SPECIAL_TOKEN}'s"),
    (5, "twice"),
    (5, "twice"),
    (None, "no id"),
    (6, "a" * 20_001),
    (7, generate_prose(1, 5_000).replace(" ", "")),
    (8, generate_prose(2, 50_000)),
]


def packed_ids(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, max_size=6), block_bytes=st.integers(1, 80))
def test_encoding_matches_reference_for_any_block_size(
    vocabulary, library, texts, block_bytes
):
    encoded = [b""] * len(texts)
    pre_tokenizer = PreTokenizer(vocabulary.special_ids)
    for block in pre_tokenizer.split(pa.array(texts, pa.string()), block_bytes):
        ids = (
            bpe.encode_pre_tokens(block.distinct, vocabulary)
            .take(block.sequence)
            .to_pylist()
        )
        for i, (start, end) in enumerate(
            zip(block.text_offsets, block.text_offsets[1:])
        ):
            encoded[i] += b"".join(ids[start:end])
    assert encoded == [packed_ids(library, text) for text in texts]


def test_only_byte_pairs_within_tokens_are_joinable(vocabulary):
    byte_pairs = {
        pair
        for token in vocabulary.tokens.to_pylist()
        for pair in zip(token, token[1:])
    }
    assert set(zip(*np.nonzero(vocabulary.joinable))) == byte_pairs
    assert (ord("q"), ord("z")) not in byte_pairs


def test_encodes_decodes_and_counts_edge_case_rows(spark, vocabulary, library):
    df = with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS), "ids", "n_tokens", "n_bytes"
    )
    expected = [
        (doc_id, text or "", packed_ids(library, text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    encoded = bpe.encode(df, vocabulary)
    counts = count_tokens(df, vocabulary)
    assert_same_rows(encoded, [(n, ids) for n, _, ids in expected])
    assert_same_rows(
        bpe.decode(encoded, vocabulary), [(n, text) for n, text, _ in expected]
    )
    assert_same_rows(
        counts, [(n, len(text.encode()), len(ids) // 4) for n, text, ids in expected]
    )
    assert "Exchange" not in physical_plan(encoded) + physical_plan(counts)


def test_empty_input_returns_empty_output(spark, vocabulary):
    assert bpe.decode(
        bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_decoding_matches_reference_for_arbitrary_ids(spark, vocabulary, library):
    rng = np.random.default_rng(0)
    cases = [rng.integers(0, high, 30).tolist() for high in (256, 60_000) * 40] + [
        [50256],
        [],
    ]
    rows = [(n, np.array(ids, "<u4").tobytes(), "stale") for n, ids in enumerate(cases)]
    encoded = make_df(
        spark, [*rows, (-1, None, "stale")], "doc_id bigint, ids binary, text string"
    )
    expected = [
        (n, library.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(cases)
    ]
    decoded = bpe.decode(encoded.withColumnRenamed("doc_id", "odd.name"), vocabulary)
    assert decoded.columns == ["odd.name", "text"]
    assert_same_rows(decoded, [*expected, (-1, "")])


def test_single_token_fast_path_excludes_unreachable_tokens(spark, library, tmp_path):
    # A synthetic vocabulary in which "abc" is a token, but "b" and "c" merge first.
    spec = json.loads(library.to_str())
    byte_tokens = {token: n for token, n in spec["model"]["vocab"].items() if n < 256}
    spec["model"]["vocab"] = byte_tokens | {"bc": 256, "ab": 257, "abc": 258}
    spec["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(spec | {"added_tokens": []}))

    vocabulary = load_vocabulary(str(path))
    assert find_single_token_strings(vocabulary).to_pylist()[256:] == [b"bc", b"ab"]
    assert len(Tokenizer.from_file(str(path)).encode("abc")) == 2
    counts = count_tokens(documents(spark, [(1, "abc"), (2, "ab")]), vocabulary)
    assert_same_rows(counts, [(1, 3, 2), (2, 2, 1)])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_job_outputs_match_reference(spark, small_dir, library):
    rows = [
        (n, text.encode(), packed_ids(library, text))
        for n, text in sample_texts(small_dir)
    ]
    assert_same_rows(
        jobs.bpe_round_trip(spark, small_dir),
        [
            (n, len(i) // 4, sha256(i).hexdigest(), sha256(text).hexdigest())
            for n, text, i in rows
        ],
    )
    assert_same_rows(
        jobs.document_tokens(spark, small_dir),
        [(n, len(text), len(ids) // 4, len(ids) // 4 > 512) for n, text, ids in rows],
    )


@pytest.mark.parametrize("max_bytes", [0, 3_000, 1 << 20])
def test_pre_token_cache_matches_uncached_encoding(vocabulary, max_bytes):
    cache = bpe.PreTokenCache(vocabulary, max_bytes)
    for seed in [0, 0, 1, 2, 3, 1, 4]:
        pre_tokens = pa.array(
            [*generate_prose(seed).encode().split(), b"<|endoftext|>"]
        )
        assert cache.encode(pre_tokens) == bpe.encode_pre_tokens(pre_tokens, vocabulary)
