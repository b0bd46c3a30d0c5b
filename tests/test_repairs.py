"""Tests for data repairs, using synthetic entries with deliberate errors."""

from rostrum.jobs import models, overviews
from rostrum.plans import participation, repairs
from tests.support import (
    assert_same_rows,
    make_entries_df,
    make_entry,
    make_df,
    to_tuples,
    write_tables,
)


def test_repair_measures_fixes_recoverable_values_and_discards_the_rest(spark):
    cases = {
        ("+24", " 170", "60.5"): (24, 170.0, 60.5, "", ""),
        ("24.5", "180 cm", "72,5"): (24, 180.0, 72.5, "age,height,weight", ""),
        ("NA", "1.75 M", "60-64"): (None, 175.0, 62.0, "height,weight", ""),
        ("240", "1750", "705"): (None, 175.0, 70.5, "height,weight", "age"),
        ("-20", "NaN", "150 lb"): (None, None, None, "", "age,height,weight"),
    }
    rows = [
        make_entry(age=age, height=height, weight=weight)
        for age, height, weight in cases
    ]
    repaired_df = repairs.repair_measures(make_entries_df(spark, rows))
    actual_df = repaired_df.select("age", "height", "weight", "repaired", "discarded")
    assert_same_rows(actual_df, cases.values())


def test_repair_measures_respects_explicit_units_and_only_flags_possible_outliers(
    spark,
):
    cases = {
        ("84", "170", "250 kg"): (84, 170.0, 250.0, "weight", "", "age,weight"),
        ("24 kg", "180 kg", "70 cm"): (None, None, None, "", "age,height,weight", ""),
        ("24", "1750 cm", "705 kg"): (24, None, None, "", "height,weight", ""),
        ("24 years", "2400 mm", "250"): (
            24,
            240.0,
            250.0,
            "age,height",
            "",
            "height,weight",
        ),
    }
    rows = [
        make_entry(age=age, height=height, weight=weight)
        for age, height, weight in cases
    ]
    repaired_df = repairs.repair_measures(make_entries_df(spark, rows))
    actual_df = repaired_df.select(
        "age", "height", "weight", "repaired", "discarded", "unusual"
    )
    assert_same_rows(actual_df, cases.values())


def test_birth_year_conflicts_detects_century_typo_despite_duplicates(spark):
    rows = [
        make_entry(year=2001, age="24"),
        make_entry(year=2005, age="28"),
        make_entry(year=2009, age="33"),
    ]
    rows += [make_entry(year=1913, age="36")] * 5 + [
        make_entry(id=2, age="60"),
        make_entry(id=None, age="60"),
    ]
    conflicts_df = repairs.birth_year_conflicts(make_entries_df(spark, rows))
    assert to_tuples(conflicts_df) == [(1, 1913, 36, 1877, 1977)]


def test_team_medals_and_shared_bronzes_are_not_flagged_as_irregular(spark):
    regular_podium = [("A", "Gold")] * 4 + [
        ("B", "Silver"),
        ("C", "Bronze"),
        ("D", "Bronze"),
    ]
    rows = [
        make_entry(id=i, team=team, medal=medal)
        for i, (team, medal) in enumerate(regular_podium)
    ]
    rows += [make_entry(event="Tied", team=team, medal="Gold") for team in "AB"]
    rows += [make_entry(id=i, event="Void") for i in (1, 2, 3, 3, None)]
    irregular_df = repairs.irregular_podiums(make_entries_df(spark, rows)).drop("games")
    assert_same_rows(irregular_df, [("Tied", 2, 0, 0, 1), ("Void", 0, 0, 0, 3)])


def test_suggests_lookup_keys_for_unmatched_keys_by_team_or_edition(spark):
    rows = [
        make_entry(),
        *[make_entry(noc="NRL", city="North Port")] * 3,
        make_entry(noc="NEW", team="Newland"),
    ]
    rows += [
        make_entry(noc="ANY", team=None),
        make_entry(team=None),
        make_entry(noc="NRL", team="NA"),
    ]
    regions_df = make_df(spark, [("NOR",)], "noc string")
    hosts_df = make_df(spark, [("Northport",)] * 2, "city string")
    suggestions_df = repairs.suggest_lookup_keys(
        make_entries_df(spark, rows), regions_df, hosts_df
    )
    expected = [
        ("noc", "NRL", "NOR", 3, 1.0),
        ("city", "North Port", "Northport", 3, 1.0),
    ]
    expected += [("noc", "NEW", None, 0, None), ("noc", "ANY", None, 0, None)]
    assert_same_rows(suggestions_df, expected)


def test_retention_counts_athlete_who_returns_after_skipping_an_edition(spark):
    rows = [
        make_entry(id=1),
        make_entry(id=1),
        make_entry(id=1, year=2009),
        make_entry(id=2),
        make_entry(id=3, year=2005),
    ]
    retention_df = participation.athlete_retention(make_entries_df(spark, rows)).drop(
        "season"
    )
    assert_same_rows(
        retention_df, [(2001, 2, 2, 1, 0.5), (2005, 1, 1, 0, 0.0), (2009, 1, 0, 0, 0.0)]
    )


def test_oldest_medalists_deduplicates_by_athlete(spark, tmp_path):
    ages = [(1, "60"), (1, "64"), (2, "50"), (3, "40"), (4, "240"), (None, "70")]
    rows = [
        make_entry(id=athlete_id, age=age, medal="Gold") for athlete_id, age in ages
    ]
    oldest_df = overviews.oldest_medalists(
        spark, write_tables(tmp_path, athlete_events=rows), k=2
    )
    assert to_tuples(oldest_df.select("id", "age")) == [(1, 64), (2, 50)]


def test_misspelt_noc_gets_no_separate_recommendations(spark, tmp_path):
    noc_codes = ["NOR", "nor", "NOR ", "NRO", "SGP"]
    rows = [
        make_entry(id=i, noc=code, medal="Gold") for i, code in enumerate(noc_codes)
    ]
    data_dir = write_tables(
        tmp_path, athlete_events=rows, noc_regions=[("NOR", "North")]
    )
    recommendations_df = models.recommend_sports(spark, data_dir)
    assert_same_rows(
        recommendations_df.select("noc", "n_entries"), [("NOR", 3), ("SGP", 1)]
    )
