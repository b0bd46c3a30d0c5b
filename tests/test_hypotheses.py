"""Validate the significance tests against textbook formulas and numerically integrated p-values."""

import bisect
import math
import statistics

import numpy as np
import pytest

from rostrum.catalogue import get_reference_sql
from rostrum.jobs import build, reports
from rostrum.plans import hypotheses
from tests.brute_force import MEDALS, group_rows, integrate, read_distinct_entries
from tests.support import (
    assert_same_rows,
    make_entries_df,
    make_entry,
    make_df,
    run_sql,
)


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_home_advantage(spark, data_dir):
    clean_rows = run_sql(
        data_dir, get_reference_sql(build.build_clean_entries)
    ).to_pylist()
    valid_rows = [
        row
        for row in clean_rows
        if row["region"] is not None and row["country"] is not None
    ]
    expected = []
    for (region,), rows in group_rows(valid_rows, "region").items():
        home = [row["medal"] in MEDALS for row in rows if row["country"] == region]
        away = [row["medal"] in MEDALS for row in rows if row["country"] != region]
        if home and away:
            z = p = None
            if variance := np.var(home + away) * (1 / len(home) + 1 / len(away)):
                z = (np.mean(home) - np.mean(away)) / math.sqrt(variance)
                p = max(2 * statistics.NormalDist().cdf(-abs(z)), 1e-8)
            expected.append((region, len(home), sum(home), len(away), sum(away), z, p))
    assert_same_rows(reports.home_advantage_test(spark, data_dir), expected)


def test_age_bands(spark, data_dir):
    def compute_p_value(chi_square, dof):
        integral = integrate(
            lambda r: r ** (dof - 1) * np.exp(-r * r / 2), math.sqrt(chi_square)
        )
        return max(1 - integral / 2 ** (dof / 2 - 1) / math.gamma(dof / 2), 1e-8)

    expected = []
    for (sport,), rows in group_rows(read_distinct_entries(data_dir), "sport").items():
        counts = np.zeros((5, 2), int)
        for row in rows:
            if row["age"] is not None:
                counts[
                    bisect.bisect([20, 25, 30, 35], row["age"]), int(row["won"])
                ] += 1
        counts = counts[counts.any(axis=1)]
        if sport is not None and len(counts) > 1 and counts.any(axis=0).all():
            expected_counts = (
                np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
            )
            stat_and_dof = (
                ((counts - expected_counts) ** 2 / expected_counts).sum(),
                len(counts) - 1,
            )
            expected.append(
                (
                    sport,
                    counts.sum(),
                    counts[:, 1].sum(),
                    *stat_and_dof,
                    compute_p_value(*stat_and_dof),
                )
            )
    assert_same_rows(reports.age_band_medal_test(spark, data_dir), expected)


def welch_test(sample_a, sample_b):
    mean_variances = [
        statistics.variance(sample) / len(sample) for sample in (sample_a, sample_b)
    ]
    if not any(mean_variances):
        return None, None, None
    t = (statistics.mean(sample_a) - statistics.mean(sample_b)) / math.sqrt(
        sum(mean_variances)
    )
    dof_terms = [
        var**2 / (len(sample) - 1)
        for var, sample in zip(mean_variances, (sample_a, sample_b))
    ]
    dof = sum(mean_variances) ** 2 / sum(dof_terms)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    central_prob = (
        2 * scale * integrate(lambda x: (1 + x * x / dof) ** (-(dof + 1) / 2), abs(t))
    )
    return t, dof, max(1 - central_prob, 1e-8)


def test_medalist_physique(spark, data_dir):
    expected = []
    for (sport, sex), rows in group_rows(
        read_distinct_entries(data_dir), "sport", "sex"
    ).items():
        for measure in ("height", "weight"):
            valid_rows = [row for row in rows if row[measure] is not None]
            samples = [
                [row[measure] for row in valid_rows if row["won"] == won]
                for won in (True, False)
            ]
            if sport is not None and sex in ("F", "M") and min(map(len, samples)) > 1:
                summary_stats = (*map(len, samples), *map(statistics.mean, samples))
                expected.append(
                    (sport, sex, measure, *summary_stats, *welch_test(*samples))
                )
    assert_same_rows(reports.medalist_physique_test(spark, data_dir), expected)


def test_statistic_is_null_for_zero_variance_samples(spark):
    rows = [
        make_entry(id=n, height="NA", weight="60.1", medal="Gold") for n in range(37)
    ]
    rows += [make_entry(id=n, height="NA", weight="70.7") for n in range(53)]
    result_df = hypotheses.medalist_physique(make_entries_df(spark, rows))
    assert_same_rows(
        result_df, [("Rowing", "F", "weight", 37, 53, 60.1, 70.7, None, None, None)]
    )


def test_statistic_is_null_when_region_always_or_never_wins(spark):
    rows = [
        ("A", "A", "Gold"),
        ("A", "B", "Bronze"),
        ("B", "B", None),
        ("B", "A", "gold"),
    ]
    clean_df = make_df(spark, rows, "region string, country string, medal string")
    result_df = hypotheses.home_advantage(clean_df)
    assert_same_rows(
        result_df, [("A", 1, 1, 1, 1, None, None), ("B", 1, 0, 1, 0, None, None)]
    )
