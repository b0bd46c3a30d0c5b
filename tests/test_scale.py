"""Scalability tests for predicate pushdown, column pruning, shuffle size and skew handling."""

import re

import pytest
from pyspark.sql.functions import col, lit

from rostrum.jobs import (
    audits,
    exploration,
    extracts,
    files,
    profiling,
    reports,
    updates,
)
from rostrum.operators import skew
from rostrum.operators.joins import left_lookup
from rostrum.operators.layout import partition_profile
from rostrum.operators.ordering import sort_by
from rostrum.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    ROWS_PER_TASK_SETTING,
    Lookup,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    physical_plan,
    settings,
)

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def get_largest_partition_fraction(df):
    sizes = [row.n_rows for row in partition_profile(df).collect()]
    return max(sizes) / sum(sizes)


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [re.findall(r"(\w+):", fields) for fields in schemas]


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (audits.athlete_lookup, "In(id, [2449,704])"),
        (exploration.team_medal_breakdown, "In(team, ["),
        (extracts.gold_entries, "EqualTo(medal,Gold)"),
        (extracts.medal_entries, "IsNotNull(medal), Not(EqualTo(medal,NA))"),
        (exploration.athlete_medals, "IsNotNull(medal), Not(EqualTo(medal,NA))"),
        (reports.medal_table, "In(medal, [Bronze,Gold,Silver])"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, job, pushed):
    assert pushed in physical_plan(job(spark, small_dir))


def test_medal_filter_is_applied_before_deduplication(spark, small_dir):
    plan = physical_plan(exploration.medals_by_year(spark, small_dir))
    assert re.search(r"DataFilters: \[[^\]]*medal#", plan)


def test_distinct_counts_prune_unused_columns(spark, small_dir):
    plan = physical_plan(exploration.teams_per_games(spark, small_dir))
    assert get_scanned_columns(plan) == [["team", "games"]]


@pytest.mark.parametrize(
    "job",
    [
        profiling.null_counts,
        profiling.summary_stats,
        reports.host_medal_lift,
        reports.physique_trends,
    ],
)
def test_deduplicating_reports_scan_once_without_shuffling_name_column(
    spark, small_dir, job
):
    plan = physical_plan(job(spark, small_dir))
    assert sum("name" in columns for columns in get_scanned_columns(plan)) == 1
    assert not re.search(r"Exchange .*\bname#", plan)


@pytest.mark.parametrize(
    "job",
    [reports.athlete_careers, audits.dependency_violations, profiling.table_inventory],
)
def test_multi_part_reports_scan_entries_once(spark, small_dir, job):
    assert physical_plan(job(spark, small_dir)).count("athlete_events.parquet") == 1


def test_top_k_applies_partial_window_group_limit_before_shuffle(spark, small_dir):
    plan = physical_plan(reports.top_athletes_per_sport(spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_tied_sort_keys_do_not_skew_partitions(spark):
    with settings(spark, AQE_DISABLED_CONF):
        sorted_df = sort_by(spark.range(8_000).withColumn("count", lit(1)), "count")
        assert get_largest_partition_fraction(sorted_df) < 0.2


def test_lookup_is_broadcast_only_within_size_limit(spark, no_broadcasts):
    facts_df = spark.range(10)
    with settings(spark, {BROADCAST_LIMIT_SETTING: 1_000}):
        small_lookup = Lookup(facts_df.withColumn("text", lit("x")), ["id"])
        large_lookup = Lookup(facts_df.withColumn("text", lit("x" * 100)), ["id"])
    assert small_lookup.is_small and "BroadcastHashJoin" in physical_plan(
        small_lookup.join(facts_df)
    )
    assert not large_lookup.is_small and "Broadcast" not in physical_plan(
        large_lookup.join(facts_df)
    )


@pytest.mark.parametrize("limit", [10_000, -1], ids=["broadcast", "salted"])
def test_broadcast_and_salted_joins_return_same_rows(spark, limit):
    facts_df = make_df(spark, [("hot",)] * 1_000 + [(None,), ("other",)], "key string")
    lookup_df = make_df(
        spark, [("hot", 1), (None, 2), ("unused", 3)], "key string, value int"
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        lookup = Lookup(lookup_df, ["key"])
    matches = [("hot", 1)] * 1_000 + [(None, 2)]
    with settings(spark, {ROWS_PER_TASK_SETTING: 100}):
        assert_same_rows(lookup.join(facts_df), matches)
        assert_same_rows(lookup.join(facts_df, "left"), [*matches, ("other", None)])
        assert_same_rows(lookup.join(facts_df, "semi"), [(key,) for key, _ in matches])
        assert_same_rows(lookup.join(facts_df, "anti"), [("other",)])


@pytest.mark.parametrize("n_tasks", [2, 500])
def test_salt_counts_depend_on_key_frequency_not_shuffle_partitions(spark, n_tasks):
    facts_df = make_df(
        spark, [("hot",)] * 950 + [("warm",)] * 101 + [("cold",)] * 100, "key string"
    )
    with settings(
        spark, {ROWS_PER_TASK_SETTING: 100, "spark.sql.shuffle.partitions": n_tasks}
    ):
        assert skew.estimate_salt_counts(facts_df, col("key")) == {"hot": 10, "warm": 2}


def test_salted_join_distributes_identical_hot_key_rows_across_partitions(
    spark, no_broadcasts
):
    facts_df = spark.range(0, 48_000, 1, 64).selectExpr("if(id % 2 = 0, 0, id) AS id")
    lookup = Lookup(spark.range(48_000), ["id"])
    with settings(spark, AQE_DISABLED_CONF | {ROWS_PER_TASK_SETTING: 375}):
        assert get_largest_partition_fraction(facts_df.join(lookup.rows, "id")) > 0.5
        assert get_largest_partition_fraction(lookup.join(facts_df)) < 0.2


def test_left_lookup_allows_aqe_skew_join_when_not_broadcast(spark, no_broadcasts):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 5 > 0, 0, id) AS key", "hash(id) AS x"
    )
    joined_df = left_lookup(
        facts_df, spark.range(1_000).selectExpr("id + 0 AS key", "1 AS y"), "key"
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, low_threshold_conf):
        assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize(
    "job",
    [
        audits.conflicting_entries,
        files.entry_file_audit,
        reports.physique_outliers,
        updates.append_late_entries,
        updates.merge_entry_corrections,
    ],
)
def test_results_match_reference_sql_with_broadcasts_disabled(
    spark, awkward_dir, no_broadcasts, job
):
    assert_matches_sql(job(spark, awkward_dir), job, awkward_dir)
