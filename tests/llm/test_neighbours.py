"""Tests for nearest neighbour search against a brute-force reference."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from rostrum.llm import jobs
from rostrum.llm.cross_polytope import CrossPolytopeTables, hadamard
from rostrum.llm.neighbours import prune_duplicate_vectors, nearest_neighbours
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, make_df, physical_plan, read_rows, to_tuples


def make_vectors_df(spark, rows):
    return make_df(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force(rows, query_ids, k):
    ids = [vec_id for vec_id, _ in rows]
    matrix = np.array([vector for _, vector in rows])
    for query_id in query_ids:
        scores = (matrix * matrix[ids.index(query_id)]).cumsum(axis=1)[:, -1].tolist()
        candidates = sorted(
            (-score, n) for n, score in zip(ids, scores) if n != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def assert_recall(actual, rows, query_ids, k):
    assert Counter(row[0] for row in actual) == dict.fromkeys(query_ids, k)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    exact = {(row[0], row[2]): row for row in brute_force(rows, query_ids, len(rows))}
    assert all(
        score == exact[query_id, vec_id][3] for query_id, _, vec_id, score in actual
    )
    assert (
        np.mean([exact[query_id, vec_id][1] <= k for query_id, _, vec_id, _ in actual])
        >= 0.9
    )


def test_fast_transform_matches_hadamard_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    np.testing.assert_allclose(hadamard(np.eye(16)), signs / 4)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    tables = CrossPolytopeTables(dimensions=6, min_buckets=900, n_tables=2, seed=0)
    points = np.random.default_rng(0).normal(size=(5, tables.width))
    probed = tables.probe(points, tables.n_buckets)
    assert tables.n_buckets == 1024 and len(np.unique(probed[0])) == 2 * 1024
    assert (probed[:, :, :1] == tables.probe(points * 2.0**900, 1)).all()


def test_recall_with_varying_norms_and_skewed_bucket(spark, no_broadcasts):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3_000, 24)) * rng.lognormal(0, 0.4, (3_000, 1))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        10,
        max_tuning_queries=50,
        block_rows=40,
    )
    assert_recall(to_tuples(result_df), rows, range(0, 3_000, 20), 10)


def test_prunes_duplicates_before_shuffle_without_changing_results(spark):
    rows = [(n, [1.0, 2.0] if n % 3 else [1.0, n / 100]) for n in range(90)]
    vectors_df = make_vectors_df(spark, rows + [rows[1]] * 50)
    pruned_df = prune_duplicate_vectors(vectors_df, k=3)
    assert re.search("WindowGroupLimit.*Partial", physical_plan(pruned_df))
    assert sorted(row.vec_id for row in pruned_df.collect()) == sorted(
        [1, 2, 4, 5, *range(0, 90, 3)]
    )
    result_df = nearest_neighbours(vectors_df, vectors_df, 3, target_recall=1)
    assert_same_rows(result_df, brute_force(rows, range(90), 3))


def test_multi_pass_search_matches_single_pass_with_ties(spark):
    points = np.random.default_rng(3).integers(-2, 3, (600, 8)).astype(float)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    multi_pass_df, single_pass_df = (
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 5 = 0"), 5, tables_per_pass=n
        )
        for n in (3, 8)
    )
    assert_same_rows(multi_pass_df, to_tuples(single_pass_df))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 2.0]),
        (4, [0.0, 2.0]),
        (5, [3.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows[:4],
        valid_rows[0],
        (5, [3.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 6),
    ]
    vectors_df = with_clashing_columns(
        make_vectors_df(spark, rows), "score", "rank", "bucket", "query_id"
    )
    assert_same_rows(
        nearest_neighbours(vectors_df, vectors_df, 20),
        brute_force(valid_rows, range(1, 6), 20),
    )


def test_expands_search_for_queries_with_too_few_candidates(spark):
    vectors_df = make_vectors_df(
        spark, enumerate(np.random.default_rng(2).normal(size=(40, 64)).tolist())
    )
    result_df = nearest_neighbours(vectors_df, vectors_df, 5, target_recall=0.1)
    assert Counter(row.query_id for row in result_df.collect()) == dict.fromkeys(
        range(40), 5
    )


@pytest.mark.parametrize("n_vectors, n_queries", [(0, 0), (1, 0), (0, 1), (1, 1)])
def test_returns_no_rows_when_no_neighbours_exist(spark, n_vectors, n_queries):
    vectors_df, queries_df = (
        make_vectors_df(spark, [(1, [1.0])] * n) for n in (n_vectors, n_queries)
    )
    result_df = nearest_neighbours(vectors_df, queries_df, 3)
    assert result_df.isEmpty() and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_job_reaches_90_percent_recall(spark, medium_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(medium_dir, "embeddings")
    ]
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 20 == 0]
    assert_recall(
        to_tuples(jobs.embedding_neighbours(spark, medium_dir)), rows, query_ids, 20
    )
