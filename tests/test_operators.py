"""Unit tests for the DataFrame operators, using small inputs and hand-computed results."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from rostrum.operators import (
    aggregates,
    changes,
    cleaning,
    duplicates,
    filters,
    gaps,
    joins,
)
from rostrum.operators import layout, ordering, profile
from rostrum.operators.cleaning import RecodeRule
from rostrum.operators.quantiles import exact_quantiles
from tests.support import assert_same_rows, make_df, to_tuples

KEY_VALUE_SCHEMA = "key string, value string"


@pytest.fixture
def spellings(spark):
    values = [None, None, "", " ", "NA", "NA", "NA", "na", "x"]
    return make_df(spark, [(value, 1) for value in values], "text string, number int")


def test_select_columns_orders_and_renames(spellings):
    selected_df = cleaning.select_columns(
        spellings, ["number", "text"], {"text": "label"}
    )
    assert selected_df.columns == ["number", "label"]


def test_recode_applies_first_matching_rule_and_treats_nulls_as_non_matches(spark):
    df = make_df(
        spark,
        [("a", "b"), (None, "b"), ("a", None), ("z", "z"), (None, None)],
        KEY_VALUE_SCHEMA,
    )
    rules = [RecodeRule("key", "a", "first"), RecodeRule("value", "b", "second")]
    recoded_df = cleaning.recode(df, "value", rules)
    assert [value for _, value in to_tuples(recoded_df)] == [
        "first",
        "second",
        "first",
        "z",
        None,
    ]


def test_replace_values_does_not_chain(spark):
    df = make_df(spark, [("a", "a"), ("a", "b")], KEY_VALUE_SCHEMA)
    replaced_df = cleaning.replace_values(df, "value", {"a": "b", "b": "c"})
    assert to_tuples(replaced_df) == [("a", "b"), ("a", "c")]


def test_nullify_sentinels_requires_exact_match_and_ignores_numeric_columns(spellings):
    nullified_df = cleaning.nullify_sentinels(spellings, ["text", "number"])
    assert_same_rows(
        nullified_df, [(None, 1)] * 5 + [("", 1), (" ", 1), ("na", 1), ("x", 1)]
    )


def test_cast_measures_enables_numeric_comparison(spark):
    df = make_df(spark, [("97",), ("100",), ("72.5",), ("NA",)], "weight string")
    typed_df = cleaning.cast_measures(df, {"weight": "double"})
    assert to_tuples(profile.min_max(typed_df, ["weight"])) == [(72.5, 100.0)]


def test_filters_match_nulls_only_when_requested(spellings):
    assert filters.filter_equals(spellings, "text", "NA").count() == 3
    assert filters.filter_equals(spellings, "text", None).count() == 2
    assert filters.filter_in(spellings, "text", ["x", None]).count() == 3
    assert filters.filter_in(spellings, "text", []).count() == 0
    assert filters.filter_not_null(spellings, "text", "number").count() == 7


def test_join_audit_reports_fan_out_from_duplicate_lookup_keys(spark):
    facts_df = make_df(spark, [("two",), ("one",), ("blank",), (None,)], "key string")
    lookup_rows = [
        ("two", "a"),
        ("two", "b"),
        ("one", "c"),
        ("one", "c"),
        ("blank", None),
        (None, "d"),
    ]
    lookup_df = joins.build_lookup(
        make_df(spark, lookup_rows, KEY_VALUE_SCHEMA), "key", "value"
    )

    expected = [("two", "a"), ("two", "b"), ("one", "c"), ("blank", None), (None, None)]
    assert_same_rows(joins.enrich(facts_df, [(lookup_df, "key")]), expected)
    assert to_tuples(joins.join_audit(facts_df, lookup_df, "key")) == [(4, 5, 2)]


def test_left_lookup_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="Value"):
        joins.left_lookup(
            make_df(spark, [], KEY_VALUE_SCHEMA),
            make_df(spark, [], "key string, Value int"),
            "key",
        )


def test_deduplication_treats_nulls_as_equal(spark):
    df = make_df(
        spark,
        [(None, "a"), (None, "a"), ("k", "a"), ("k", "a"), ("k", None)],
        KEY_VALUE_SCHEMA,
    )
    assert_same_rows(duplicates.find_duplicates(df), [(None, "a"), ("k", "a")])
    assert_same_rows(duplicates.find_duplicates(df, count_column="key"), [("k", "a")])
    assert_same_rows(duplicates.find_duplicates(df, ["value"]), [("a",)])
    assert_same_rows(
        duplicates.drop_duplicates(df), [(None, "a"), ("k", "a"), ("k", None)]
    )
    assert_same_rows(
        duplicates.drop_duplicates(df, keep=["key"]), [(None,), ("k",), ("k",)]
    )


def test_find_conflicts_treats_null_as_distinct_value(spark):
    rows = [(1, "a", 1), (2, "a", 1)] * 2 + [(1, None, 1), (3, "", 1), (3, "b", 2)]
    conflicts_df = duplicates.find_conflicts(
        make_df(spark, rows, "key int, x string, y int"), ["key"]
    )
    assert_same_rows(conflicts_df, [(1, 3, 2, "x"), (3, 2, 2, "x,y")])


def test_missing_value_counts_all_include_nulls(spellings):
    assert to_tuples(gaps.null_counts(spellings)) == [(2, 0)]
    assert to_tuples(gaps.empty_counts(spellings, ["text"])) == [(3,)]
    assert to_tuples(gaps.sentinel_counts(spellings, sentinel="1")) == [(2, 9)]
    stage_counts_df = gaps.sentinel_counts(spellings, stages=("all", "once"))
    assert_same_rows(stage_counts_df, [("all", 5, 0), ("once", 2, 0)])


def test_null_counts_supports_more_than_64_columns(spark):
    columns = [f"if(id < {i}, NULL, 1) AS `column {i}`" for i in range(70)]
    assert to_tuples(gaps.null_counts(spark.range(80).selectExpr(*columns))) == [
        tuple(range(70))
    ]


def test_quality_report_counts_null_empty_and_sentinel_values_separately(spellings):
    expected = [
        ("all", "text", 9, 2, 1, 3, 3),
        ("once", "text", 6, 1, 1, 1, 3),
        ("all", "number", 9, 0, 0, 0, 1),
        ("once", "number", 6, 0, 0, 0, 1),
    ]
    assert_same_rows(gaps.quality_report(spellings, ("all", "once")), expected)


def test_profiling_returns_counts_stats_and_column_types(spellings):
    assert to_tuples(profile.row_count(spellings)) == [(9,)]
    assert to_tuples(profile.distinct_counts(spellings)) == [(5, 1)]
    assert to_tuples(profile.summary_stats(spellings.limit(1))) == [
        ("number", 1, 1.0, None, 1.0, 1.0)
    ]
    expected_profile = [("text", 1, "string", 9, 7), ("number", 2, "int", 9, 9)]
    assert to_tuples(profile.column_profile(spellings)) == expected_profile


def test_grouped_aggregates_keep_null_keys_and_skip_null_values(spark):
    df = make_df(
        spark, [("a", 1), ("a", 1), ("a", 7), (None, None)], "key string, value int"
    )
    assert_same_rows(aggregates.count_by(df, ["key"]), [("a", 3), (None, 1)])
    assert_same_rows(aggregates.count_by(df, ["key"], "value"), [("a", 3), (None, 0)])
    assert_same_rows(
        aggregates.mean_by(df, ["key"], ["value"]), [("a", 3.0), (None, None)]
    )
    assert_same_rows(
        aggregates.find_dependency_violations(df, ["key"], "value"), [("a", 2)]
    )
    histogram_df = aggregates.histogram(df, "value", ["key"], 5)
    assert_same_rows(histogram_df, [("a", 0.0, 2), ("a", 5.0, 1)])
    counts_df = aggregates.conditional_counts(df, ["key"], {"large": col("value") > 5})
    assert_same_rows(counts_df, [("a", 1), (None, 0)])


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_top_k_tie_breaking_is_independent_of_partitioning(spark, n_partitions):
    df = make_df(
        spark,
        [("c", 1), ("b", 1), (None, 1), ("z", 2), ("a", None)],
        "key string, n int",
    )
    top_df = ordering.top_k(df.repartition(n_partitions), "n", 3)
    assert to_tuples(top_df) == [("z", 2), (None, 1), ("b", 1)]


def test_repartitioning_distributes_identical_rows_evenly(spark):
    repartitioned_df = layout.repartition_table(
        spark.range(0, 1000, 1, 1).select(lit("same")), 4
    )
    assert layout.partition_count(repartitioned_df) == 4
    assert_same_rows(
        layout.partition_profile(repartitioned_df), [(i, 250) for i in range(4)]
    )


def test_exact_quantiles_match_nearest_rank_reference(spark):
    rng = random.Random(3)
    groups = {
        None: [rng.uniform(-50, 50) for _ in range(501)],
        "within one band": [170 + rng.random() / 1000 for _ in range(200)],
        "mostly one value": [0.0] * 300 + [-1e300, 1e300, 1e-300],
        "single": [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"least": 0.0, "q1": 0.25, "q2": 0.5, "q3": 0.75, "greatest": 1.0}
    quantiles_df = exact_quantiles(
        make_df(spark, rows, "key string, x double"), ["key"], "x", probabilities
    )

    def compute_quantiles(values):
        return [
            sorted(values)[max(math.ceil(q * len(values)), 1) - 1]
            for q in probabilities.values()
        ]

    expected = {
        (key, len(values), *compute_quantiles(values)) for key, values in groups.items()
    }
    assert set(to_tuples(quantiles_df)) == expected


def test_apply_changes_upserts_and_deletes(spark):
    target_df = make_df(
        spark,
        [("a", "1"), ("a", "2"), ("b", "1"), ("c", "1"), ("c", "1")],
        KEY_VALUE_SCHEMA,
    )
    change_log = [
        ("a", "old", None),
        ("a", None, 1),
        ("b", "gone", 2),
        ("b", "back", 1),
        ("d", "new", 1),
    ]
    latest_df = changes.latest_per_key(
        make_df(spark, change_log, f"{KEY_VALUE_SCHEMA}, time int"), ["key"], ["time"]
    )
    merged_df = changes.apply_changes(
        target_df, latest_df, ["key"], col("value") == "gone"
    )
    assert_same_rows(merged_df, [("a", None), ("c", "1"), ("c", "1"), ("d", "new")])


def test_find_new_rows_uses_null_safe_equality(spark):
    existing_df = make_df(spark, [("a", None), ("b", "1")], KEY_VALUE_SCHEMA)
    candidates_df = make_df(
        spark, [("a", None), ("b", None), (None, "a")], KEY_VALUE_SCHEMA
    )
    assert_same_rows(
        changes.find_new_rows(existing_df, candidates_df), [("b", None), (None, "a")]
    )
