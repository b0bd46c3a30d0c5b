"""Tests for sequence packing: solver optimality and lossless document reconstruction."""

import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from rostrum.llm import jobs
from rostrum.llm.packing import assemble_sequences, pack
from rostrum.llm.packing_plan import (
    find_exact_fit_combinations,
    plan_slots,
    round_repeats,
    solve_repeats,
)
from tests.llm.support import SMALL_BATCH_SETTINGS, sample_texts, with_clashing_columns
from tests.support import assert_same_rows, make_df, settings, to_tuples

COUNTS = st.one_of(st.just(0), st.integers(0, 3), st.integers(0, 300))
HISTOGRAMS = st.lists(COUNTS, min_size=1, max_size=24).map(
    lambda counts: np.array([0, *counts])
)


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def make_encoded_df(spark, rows):
    rows = [(doc_id, None if ids is None else as_bytes(ids)) for doc_id, ids in rows]
    return make_df(spark, rows, "doc_id bigint, ids binary")


def sequence_lengths(pieces, window):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= window
    )
    return [lengths[n] for n in range(len(lengths))]


@hypothesis_settings(max_examples=200, deadline=None)
@given(HISTOGRAMS, st.integers(1, 4))
def test_finds_all_exact_fit_combinations_and_least_squares_optimum(histogram, depth):
    window = len(histogram) - 1
    combinations = find_exact_fit_combinations(histogram, depth)
    candidates = combinations_with_replacement([0, *np.flatnonzero(histogram)], depth)
    assert sorted(map(tuple, combinations)) == [
        lengths for lengths in candidates if sum(lengths) == window
    ]

    matrix = (combinations[:, :, None] == np.arange(1, window + 1)).sum(axis=1)
    repeats = solve_repeats(combinations, histogram)
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert (
        (repeats >= 0).all()
        and (neg_gradient < 1e-3).all()
        and (abs(neg_gradient[repeats > 0]) < 1e-3).all()
    )


@hypothesis_settings(max_examples=200, deadline=None)
@given(HISTOGRAMS, st.sampled_from([0, 0.1, 1]))
def test_plan_assigns_non_overlapping_slots_to_all_pieces(histogram, max_padding):
    assigned_counts = np.zeros_like(histogram)
    used_positions = []
    for length, first_index, count, position, stride in plan_slots(
        histogram, 3, max_padding
    ):
        assert first_index == assigned_counts[length]
        assigned_counts[length] += count
        used_positions += [
            position + n * stride + offset
            for n in range(count)
            for offset in range(length)
        ]
    assert (assigned_counts == histogram).all() and len(used_positions) == len(
        set(used_positions)
    )


def test_least_squares_finds_perfect_packing_missed_by_best_fit():
    histogram = np.bincount([4] * 100 + [3] * 200, minlength=11)
    combinations = find_exact_fit_combinations(histogram, 3)
    patterns, remaining = round_repeats(
        combinations, solve_repeats(combinations, histogram), histogram
    )
    assert patterns == [((4, 3, 3), 100)] and not remaining.any()


@pytest.mark.parametrize(
    "sizes",
    [
        [n * 37 % 150 if n % 3 else 9 for n in range(900)],
        [39] * 200,
        [0, 62, 63, 64, 200_000],
    ],
    ids=["one frequent length", "tails that do not pair up", "edges"],
)
def test_packing_is_lossless_and_respects_max_padding(spark, sizes):
    rows = [(n, list(range(n + 8, n + 8 + size))) for n, size in enumerate(sizes)]
    pieces = pack(
        make_encoded_df(spark, rows), window=64, end_id=7, max_padding=0.02
    ).collect()
    assert min(sequence_lengths(pieces, 64)[:-1]) >= 63
    rebuilt = defaultdict(bytearray)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert len(rebuilt[piece.doc_id]) == 4 * piece.start
        assert (len(piece.ids), piece.doc_tokens) == (
            4 * piece.length,
            sizes[piece.doc_id] + 1,
        )
        rebuilt[piece.doc_id] += piece.ids
    assert rebuilt == {doc_id: as_bytes([*ids, 7]) for doc_id, ids in rows}


def test_result_is_independent_of_partitioning(spark):
    encoded_df = make_encoded_df(spark, [(n, [n] * (n % 7)) for n in range(300)])
    expected = to_tuples(pack(encoded_df, 16, 0))
    with settings(spark, SMALL_BATCH_SETTINGS | {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(pack(encoded_df.repartition(5), 16, 0), expected)


def test_handles_edge_case_rows(spark):
    encoded_df = make_encoded_df(
        spark, [(1, None), (2, []), (3, [5]), (3, [5]), (None, [6])]
    )
    pieces_df = pack(
        with_clashing_columns(encoded_df, "length", "start", "offset"),
        window=8,
        end_id=9,
    )
    assert sequence_lengths(pieces_df.collect(), 8) == [8]
    expected = [(1, [9]), (2, [9]), (3, [5, 9]), (3, [5, 9]), (None, [6, 9])]
    assert_same_rows(
        pieces_df.select("doc_id", "ids"), [(n, as_bytes(ids)) for n, ids in expected]
    )
    assert pack(make_encoded_df(spark, []), window=8, end_id=9).isEmpty()


@pytest.mark.parametrize("tail, padding", [([1, 2], [0] * 5), ([1, 2, 3], [])])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, tail, padding):
    pieces_df = pack(make_encoded_df(spark, [(1, [4] * 8 + tail)]), window=8, end_id=9)
    assert_same_rows(
        assemble_sequences(pieces_df, window=8, pad_id=0),
        [
            (0, as_bytes([4] * 8), [8]),
            (1, as_bytes([*tail, 9, *padding]), [len(tail) + 1]),
        ],
    )


def test_job_packs_token_ids_matching_reference_tokenizer(spark, small_dir, library):
    token_ids = {
        n: [*library.encode(text).ids, 0] for n, text in sample_texts(small_dir)
    }
    pieces = jobs.packed_pieces(spark, small_dir).collect()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(
            as_bytes(token_ids[doc_id][start : start + length])
        )
        assert doc_tokens == len(token_ids[doc_id])
    lengths = sequence_lengths(pieces, 1024)
    assert (
        sum(lengths) == sum(map(len, token_ids.values())) > 0.99 * 1024 * len(lengths)
    )
