"""Tests for exact deduplication against SQL and pure-Python reference implementations."""

from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import spark_partition_id

from rostrum.llm import jobs
from rostrum.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_spacing,
)
from tests.llm.support import (
    SMALL_BATCH_SETTINGS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, assert_same_table, physical_plan, settings

LONG_TEXT = generate_prose(0, 100_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (None, "twice"),
    (None, "no id"),
    (4, "Twice"),
    (5, LONG_TEXT),
    (6, LONG_TEXT),
    (7, LONG_TEXT + "!"),
]


def brute_force(rows, select_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[sha256((text or "").encode()).hexdigest()].append(doc_id)
    for digest, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), digest


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_handles_edge_case_rows(spark, keep, best):
    input_df = with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS), "kept", "keep_id", "key", "range"
    )
    assert_same_rows(
        find_exact_duplicates(input_df, keep=keep), brute_force(EDGE_CASE_ROWS, best)
    )


def test_skewed_text_is_spread_across_partitions_as_one_group(spark):
    rows = [
        (n, "the same opening " * 9 + str(n % 700 if n % 3 else ""))
        for n in range(6_000)
    ]
    with settings(spark, SMALL_BATCH_SETTINGS):
        result_df = find_exact_duplicates(documents(spark, rows))
        assert_same_rows(result_df, brute_force(rows, min))
        partition_sizes = result_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < len(rows) / 4


@pytest.mark.parametrize("shared_id", [None, -1])
def test_skewed_duplicate_row_is_spread_across_partitions_and_kept_once(
    spark, shared_id
):
    rows = [
        (n, f"text {n}") if n % 2 else (shared_id, "page not found")
        for n in range(6_000)
    ]
    with settings(spark, SMALL_BATCH_SETTINGS):
        result_df = find_exact_duplicates(documents(spark, rows).repartition(48))
        assert_same_rows(result_df, brute_force(rows, min))
        partition_sizes = (
            result_df.where("group_size > 1")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < len(rows) / 4


def test_hash_collision_does_not_merge_distinct_texts(spark):
    # These texts are constructed to collide under XXH64 for any seed.
    filler = "x" * 24
    rows = [
        (1, f"U9z99Z99{filler}9999W9y6{filler}"),
        (2, f"9lATaEqi{filler}99999Z9z{filler}"),
    ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows * 50)), brute_force(rows * 50, min)
    )


def test_deduplicates_on_normalised_text_and_preserves_original_rows(spark):
    rows = [
        (2, " Two  Words"),
        (2, " Two  Words"),
        (3, "two words\n"),
        (4, None),
        (5, " "),
    ]
    input_df = with_clashing_columns(documents(spark, rows), "kept", "document")
    deduped_df = drop_exact_duplicates(input_df, fold_case_and_spacing)
    assert deduped_df.columns == input_df.columns
    assert_same_rows(
        deduped_df, [(2, " Two  Words", *["extra"] * 3), (4, None, *["extra"] * 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql_without_python_udfs(spark, medium_dir):
    result_df = jobs.exact_copies(spark, medium_dir)
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )
    table = duckdb.read_parquet(f"{medium_dir}/documents.parquet")
    expected = table.query("documents", jobs.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_table(result_df.toArrow(), expected)
