"""Test approximate aggregations and samples against exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from rostrum.jobs import profiling, reports
from rostrum.plans import physique
from rostrum.plans.archive import read_raw_entries
from tests.brute_force import group_rows, read_distinct_entries
from tests.support import assert_same_rows, read_rows, to_tuples


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_per_column(spark, data_dir):
    rows = read_rows(data_dir)
    profile = to_tuples(profiling.approx_distinct_counts(spark, data_dir))
    assert [name for name, _, _ in profile] == list(rows[0])
    for name, n_non_null, estimate in profile:
        values = [row[name] for row in rows if row[name] is not None]
        assert n_non_null == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03)


def test_rollup_does_not_double_count_athletes(spark, data_dir):
    rows = [row | {"any": None} for row in read_rows(data_dir) if row["id"] is not None]
    grains = {
        "noc_games": ("noc", "games"),
        "noc": ("noc", "any"),
        "games": ("any", "games"),
        "all": ("any", "any"),
    }
    exact_counts = {
        (grain, *key): len({row["id"] for row in group})
        for grain, keys in grains.items()
        for key, group in group_rows(rows, *keys).items()
    }
    estimates = to_tuples(reports.approx_athlete_rollup(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.03
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = {
        (*key, measure): values
        for key, rows in group_rows(
            read_distinct_entries(data_dir), "sport", "sex"
        ).items()
        for measure in ("age", "height", "weight")
        if (values := sorted(row[measure] for row in rows if row[measure] is not None))
    }
    estimates = to_tuples(reports.approx_measure_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(list(groups))
    for row in estimates:
        values, n_values, quantiles = groups[row[:3]], row[3], list(row[4:])
        assert n_values == len(values) and quantiles == sorted(quantiles)
        for q, estimate in zip(
            physique.BOX_PLOT_FRACTIONS.values(), quantiles, strict=True
        ):
            min_rank = math.floor((q - 0.01) * n_values)
            max_rank = math.ceil((q + 0.01) * n_values + 1)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_sample_is_drawn_uniformly_from_eligible_entries(spark, data_dir):
    columns = ("id", "games", "event", "sex", "height", "weight")
    entries = [
        tuple(row[name] for name in columns) for row in read_distinct_entries(data_dir)
    ]
    sample = to_tuples(reports.sample_entries_for_charts(spark, data_dir))
    assert {row[3] for row in sample} == {"F", "M"}
    for sex in "FM":
        eligible = [row for row in entries if row[3] == sex and None not in row[4:]]
        sampled = [row for row in sample if row[3] == sex]
        assert len(sampled) == min(2_000, len(eligible))
        assert {row[-1] for row in sampled} == {len(eligible)}
        assert Counter(row[:-1] for row in sampled) <= Counter(eligible)
        for measure_idx in (4, 5):
            observed, population = (
                np.array([row[measure_idx] for row in rows])
                for rows in (sampled, eligible)
            )
            assert (
                max(
                    abs((observed <= x).mean() - (population <= x).mean())
                    for x in set(population)
                )
                < 0.04
            )


def test_sample_does_not_depend_on_row_order(spark, small_dir):
    entries_df = read_raw_entries(spark, small_dir)
    reordered_df = entries_df.unionByName(entries_df).repartition(7, "weight")
    expected = to_tuples(physique.chart_sample(entries_df, 25))
    assert len(expected) == 50
    assert_same_rows(physique.chart_sample(reordered_df, 25), expected)
