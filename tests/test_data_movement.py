"""Test that full-table jobs limit shuffle volume and keep partition sizes bounded."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from rostrum.catalogue import discover_jobs
from rostrum.operators.duplicates import drop_duplicates
from rostrum.operators.layout import partition_profile
from rostrum.operators.skew import BROADCAST_LIMIT_SETTING, ROWS_PER_TASK_SETTING
from rostrum.plans.archive import read_raw_entries
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_entry,
    make_df,
    physical_plan,
    settings,
    shuffled_bytes,
    write_tables,
)

JOBS = discover_jobs()
# Shuffle budget per job, as a multiple of the bytes written by one full shuffle of the entries.
SHUFFLE_SHARES = {
    "build_sql_catalog": 0.4,
    "build_clean_entries": 0.4,
    "export_clean_csv": 0.4,
    "publish_analyses": 1.5,
    "impute_weights": 0.4,
    "clear_sentinels": 0.4,
    "entries_in_time_order": 1.3,
    "append_late_entries": 0.6,
    "build_distinct_entries": 0.4,
    "repartition_clean_entries": 0.6,
    "unrepeated_entries": 0.4,
}


@pytest.fixture(scope="module")
def whole_shuffle(spark, medium_dir):
    return shuffled_bytes(spark, read_raw_entries(spark, medium_dir).distinct)


@pytest.mark.parametrize("name", SHUFFLE_SHARES)
def test_deduplication_stays_within_shuffle_budget(
    spark, medium_dir, whole_shuffle, name
):
    n_bytes = shuffled_bytes(spark, lambda: JOBS[name](spark, medium_dir))
    assert 0 < n_bytes < SHUFFLE_SHARES[name] * whole_shuffle


@pytest.mark.parametrize("limit", [1 << 20, 64, -1], ids=["roomy", "overfull", "none"])
def test_deduplication_is_exact_for_any_broadcast_limit(spark, limit):
    # Spark's hash functions skip nulls, so the first two rows collide.
    rows = [("a", None, 0.5), (None, "a", 0.5), (None, "a", 1.5), (None, None, None)]
    rows += [(str(number), "b", 0.5) for number in range(500)]
    duplicated_df = make_df(
        spark, rows + rows[3::5] * 2, "x string, y string, z double"
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        assert_same_rows(drop_duplicates(duplicated_df), rows)


def test_merge_above_broadcast_limit_avoids_full_shuffle(
    spark, medium_dir, whole_shuffle
):
    job = JOBS["merge_entry_corrections"]
    with settings(spark, {BROADCAST_LIMIT_SETTING: 16_384}):
        assert (
            shuffled_bytes(spark, lambda: job(spark, medium_dir)) < 0.4 * whole_shuffle
        )
        assert_matches_sql(job(spark, medium_dir), job, medium_dir)


def test_sort_keeps_range_partition_sizes_bounded(spark, tmp_path):
    rows = [
        make_entry(id=n * 7 % 6_000, year=2001 + (n % 10 == 0)) for n in range(6_000)
    ]
    job = JOBS["entries_in_time_order"]
    data_dir = write_tables(tmp_path, athlete_events=rows + rows[::50])
    with settings(spark, {ROWS_PER_TASK_SETTING: 500}):
        sorted_df = job(spark, data_dir)
    actual = sorted_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in actual).values()) <= 500
    assert [(row.year, row.id) for row in actual] == sorted(
        (r["year"], r["id"]) for r in rows
    )
    assert_matches_sql(sorted_df, job, data_dir)


def test_dependency_violations_scales_partitions_and_is_exact_for_hot_keys(
    spark, tmp_path
):
    rows = [
        make_entry(id=n % 700, name=f"Name {n % 300}" if n % 2 else None)
        for n in range(2_000)
    ]
    job = JOBS["dependency_violations"]
    data_dir = write_tables(tmp_path, athlete_events=rows)
    write_tables(
        tmp_path,
        athlete_events=[
            *rows,
            make_entry(id=None),
            make_entry(sex="M", city="Elsewhere"),
        ],
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: 250}):
        violations_df = job(spark, data_dir)
    (n_partitions,) = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", physical_plan(violations_df)
    )
    assert int(n_partitions) * 250 >= 4 * 4_002
    assert_matches_sql(violations_df, job, data_dir)
