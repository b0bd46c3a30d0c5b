"""Tests for the ML models, including evaluation on held-out data."""

import logging
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from rostrum.jobs import models
from rostrum.plans import body_types, medal_model, recommendations, weight_model
from rostrum.plans.archive import read_raw_entries
from tests.brute_force import MEDALS, area_under_roc, group_rows, read_distinct_entries
from tests.support import (
    assert_same_rows,
    make_entries_df,
    make_entry,
    make_df,
    to_tuples,
    write_tables,
)


def has_plausible_measurements(row):
    return 120 <= (row["height"] or 0) <= 230 and 25 <= (row["weight"] or 0) <= 220


def get_entries_with_plausible_measurements(data_dir):
    return [
        row
        for row in read_distinct_entries(data_dir)
        if has_plausible_measurements(row) and row["id"] is not None
    ]


@pytest.fixture
def lopsided_dir(tmp_path):
    """Write skewed data: a third of the athletes have identical measurements, and four are outliers."""
    rng = random.Random(6)
    heights = [rng.gauss(175, 8) for _ in range(4_000)]
    measurements = [(height, height - 105 + rng.gauss(0, 2)) for height in heights]
    measurements += [(181, 77)] * 2_000 + [(120, 25), (120, 220), (230, 25), (230, 220)]
    rows = [
        make_entry(id=i, height=f"{h:.2f}", weight=f"{w:.2f}")
        for i, (h, w) in enumerate(measurements)
    ]
    return write_tables(tmp_path, athlete_events=rows)


def test_medal_model_beats_noc_baseline_on_held_out_editions(spark, medium_dir, caplog):
    entries = [
        row for row in read_distinct_entries(medium_dir) if row["year"] is not None
    ]
    train_rows = [row for row in entries if row["year"] < 2009]
    overall_rate = np.mean([row["won"] for row in train_rows])
    rows_by_noc = group_rows(train_rows, "noc")
    noc_rates = {
        noc: np.mean([row["won"] for row in rows])
        for (noc,), rows in rows_by_noc.items()
    }

    with caplog.at_level(logging.INFO, "rostrum"):
        predictions = models.predict_medals(spark, medium_dir).toArrow().to_pylist()

    assert len(predictions) == len(entries) - len(train_rows)
    labels = [row["medal"] in MEDALS for row in predictions]
    model_auc = area_under_roc(
        [row["medal_probability"] for row in predictions], labels
    )
    baseline_auc = area_under_roc(
        [noc_rates.get(row["noc"], overall_rate) for row in predictions], labels
    )
    assert model_auc > baseline_auc
    expected_metrics = {
        "medal_probability": model_auc,
        "baseline_probability": baseline_auc,
    }
    assert caplog.records[-1].args == pytest.approx(expected_metrics, abs=1e-3)


def test_medal_probabilities_depend_only_on_features_and_training_labels(
    spark, awkward_dir
):
    features = ["sex", "age", "height", "weight", "noc", "season", "sport"]
    entries_df = read_raw_entries(spark, awkward_dir)
    relabelled_df = entries_df.withColumn(
        "medal", expr("if(year >= 2009, 'Gold', medal)")
    )
    before, after = (
        set(
            to_tuples(
                medal_model.score_later_editions(df).select(
                    *features, "medal_probability"
                )
            )
        )
        for df in (entries_df, relabelled_df)
    )
    assert before == after
    assert len(before) == len({row[:-1] for row in before})
    assert all(0 < row[-1] < 1 for row in before)


def test_medal_probability_defaults_to_half_without_training_data(spark):
    scored_df = medal_model.score_later_editions(
        make_entries_df(spark, [make_entry(year=2013)])
    )
    assert scored_df.first().medal_probability == 0.5


def test_roc_auc_gives_ties_half_credit(spark):
    rows = [("Gold", 0.9), ("Silver", 0.5), ("NA", 0.5), (None, 0.1)]
    scored_df = make_df(spark, rows, "medal string, chance double")
    assert medal_model.compute_roc_auc(scored_df, ["chance"]) == {"chance": 3.5 / 4}
    assert medal_model.compute_roc_auc(scored_df.limit(1), ["chance"]) == {
        "chance": None
    }


def test_weight_imputation_beats_linear_baseline_on_masked_weights(spark, medium_dir):
    entries = get_entries_with_plausible_measurements(medium_dir)
    train_points = np.array(
        [(row["height"], row["weight"]) for row in entries if row["id"] % 4]
    )
    held_out = {
        (r["id"], r["games"], r["height"]): r["weight"]
        for r in entries
        if r["id"] % 4 == 0
    }
    masked_weight = expr("if(id % 4 = 0, 'NA', weight)")
    masked_df = read_raw_entries(spark, medium_dir).withColumn("weight", masked_weight)

    imputed_rows = weight_model.impute_weights(masked_df).toArrow().to_pylist()

    filled_weights = {
        (row["id"], row["games"], row["height"]): row["filled_weight"]
        for row in imputed_rows
    }
    linear_fit = np.polynomial.Polynomial.fit(*train_points.T, deg=1)
    model_error = np.linalg.norm(
        [filled_weights[key] - weight for key, weight in held_out.items()]
    )
    baseline_error = np.linalg.norm(
        [linear_fit(key[2]) - weight for key, weight in held_out.items()]
    )
    assert model_error < 0.7 * baseline_error


def test_weight_imputation_predicts_plausible_values_for_dirty_data(spark, awkward_dir):
    imputed_df = weight_model.impute_weights(read_raw_entries(spark, awkward_dir))
    rows = imputed_df.toArrow().to_pylist()
    input_columns = imputed_df.columns[:-2]
    expected = [
        tuple(row[name] for name in input_columns)
        for row in read_distinct_entries(awkward_dir)
    ]
    assert_same_rows(
        [tuple(row[name] for name in input_columns) for row in rows], expected
    )
    for row in rows:
        assert 25 <= row["predicted_weight"] <= 220
        source_column = "predicted_weight" if row["weight"] is None else "weight"
        assert row["filled_weight"] == row[source_column]
    for group in group_rows(rows, "sex", "sport", "age", "height").values():
        assert len({row["predicted_weight"] for row in group}) == 1

    errors = [
        row["predicted_weight"] - row["weight"]
        for row in rows
        if has_plausible_measurements(row)
    ]
    n_filled = sum(row["weight"] is None for row in rows)
    expected_metrics = (len(errors), np.sqrt(np.mean(np.square(errors))), n_filled)
    assert weight_model.evaluate_imputation(imputed_df) == pytest.approx(
        expected_metrics
    )


@pytest.mark.parametrize(("known_weight", "prediction"), [("705", None), ("64", 64.0)])
def test_weight_imputation_with_zero_or_one_training_row(
    spark, known_weight, prediction
):
    rows = [
        make_entry(weight=known_weight),
        make_entry(weight="NA", height="NA", age="NA", sport="Other"),
    ]
    imputed_df = weight_model.impute_weights(make_entries_df(spark, rows))
    assert_same_rows(imputed_df.select("predicted_weight"), [(prediction,)] * 2)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir", "lopsided_dir"])
def test_body_type_clusters_have_lower_inertia_than_height_quintiles(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    entries = get_entries_with_plausible_measurements(data_dir)
    expected_means = [
        (athlete_id, *np.mean([(row["height"], row["weight"]) for row in rows], axis=0))
        for (athlete_id,), rows in group_rows(entries, "id").items()
    ]
    athletes = sorted(
        to_tuples(models.physique_clusters(spark, data_dir)), key=lambda row: row[1]
    )
    assert_same_rows([row[:3] for row in athletes], expected_means)

    points = np.array([row[1:3] for row in athletes])
    points /= points.std(axis=0)
    labels = np.array([row[3] for row in athletes])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.97
    baseline_inertia = sum(
        len(bucket) * bucket.var(axis=0).sum() for bucket in np.array_split(points, 5)
    )
    assert np.square(points - centroids[labels]).sum() < baseline_inertia


def test_identical_athletes_share_one_body_type(spark):
    athletes_df = body_types.assign_body_types(
        make_entries_df(spark, [make_entry(id=1), make_entry(id=2)])
    )
    assert_same_rows(body_types.describe_body_types(athletes_df), [(0, 2, 170.0, 60.0)])


def test_recommendations_rank_synthetic_speciality_first(spark):
    rng = random.Random(1)
    specialities = {"AAA": "Rowing", "BBB": "Skating", "CCC": "Fencing"}
    rows = [
        make_entry(
            id=i,
            noc=noc,
            sport=sport,
            event=f"{sport} {i}",
            medal="Gold" if won else "NA",
        )
        for noc in [*specialities, "DDD", "EEE", "FFF", "GGG", "HHH", "III", None, "NA"]
        for sport in [*specialities.values(), None]
        for i in range(100)
        for won in [rng.random() < (0.45 if specialities.get(noc) == sport else 0.15)]
    ]
    duplicate_medal_rows = [make_entry(noc="AAA", sport="Archery", medal="Gold")] * 50
    discontinued_sport_fields = {
        "noc": "AAA",
        "sport": "Tug",
        "year": 1901,
        "medal": "Gold",
    }
    discontinued_sport_rows = [
        make_entry(id=i, event=str(i), **discontinued_sport_fields) for i in range(9)
    ]

    entries_df = make_entries_df(
        spark, rows + duplicate_medal_rows + discontinued_sport_rows
    )
    recommendations_df = recommendations.recommend_sports(entries_df, k=9)

    ranks = {(row.noc, row.sport): row.place for row in recommendations_df.collect()}
    assert all(ranks[pair] == 1 for pair in specialities.items())
    assert ranks["AAA", "Archery"] == 4
    assert {sport for _, sport in ranks} == {"Rowing", "Skating", "Fencing", "Archery"}
    assert not {None, "NA"} & {noc for noc, _ in ranks}


def test_recommended_sports_beat_noc_medal_rate_on_held_out_editions(spark, medium_dir):
    train_df = read_raw_entries(spark, medium_dir).filter("year < 2001")
    recommended_pairs = set(
        to_tuples(recommendations.recommend_sports(train_df).select("noc", "sport"))
    )
    test_rows = [
        row for row in read_distinct_entries(medium_dir) if (row["year"] or 0) >= 2001
    ]

    def count_medals(rows):
        return len(
            group_rows(
                (row for row in rows if row["won"]), "games", "event", "team", "medal"
            )
        )

    actual_medals = baseline_medals = 0
    for rows in group_rows(test_rows, "noc").values():
        recommended_rows = [
            row for row in rows if (row["noc"], row["sport"]) in recommended_pairs
        ]
        actual_medals += count_medals(recommended_rows)
        baseline_medals += count_medals(rows) * len(recommended_rows) / len(rows)
    assert actual_medals > 1.2 * baseline_medals
