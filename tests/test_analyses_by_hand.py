"""Test the standard analyses against hand-computed results on a small synthetic dataset.

The clean table has eight rows:

    Ann (1)   Northland  2001 Summer  Northport  Rowing Single  Gold    from two exact duplicates
    Ann (1)   Northland  2005 Summer  Twinford   Rowing Pair    Silver  twice: two host countries
    Bob (2)   Southland  2001 Summer  Northport  Rowing Pair    none    twice: 'NA' vs. null
    Bob (3)   Southland  2001 Winter  Northport  Skating Short  Gold
    Bob (3)   Southland  2001 Winter  Northport  Skating Long   Gold
    Cy (4)    Southland  null games   Northport  Skating Long   Bronze  null sex
"""

import pytest

from rostrum.jobs import exploration
from rostrum.plans.analyses import PUBLISHED_ANALYSES
from tests.support import assert_same_rows, make_entry, to_tuples, write_tables

SOUTH = {"name": "Bob", "sex": "M", "team": "Southland", "noc": "SOU"}
ROWER = SOUTH | {"id": 2, "age": "30", "height": "190", "weight": "NA", "event": "Pair"}
SKATING = SOUTH | {
    "games": "2001 Winter",
    "season": "Winter",
    "sport": "Skating",
    "event": "Long",
}
SKATER = SKATING | {
    "id": 3,
    "age": "20",
    "height": "180",
    "weight": "80.5",
    "medal": "Gold",
}
UNKNOWN = {
    "id": 4,
    "name": "Cy",
    "sex": None,
    "games": None,
    "age": "NA",
    "medal": "Bronze",
}
LATER = {
    "games": "2005 Summer",
    "year": 2005,
    "city": "Twinford",
    "age": "27",
    "weight": "63",
}
ENTRIES = [
    *[make_entry(name="Ann", event="Single", medal="Gold")] * 2,
    make_entry(name="Ann", event="Pair", medal="Silver", **LATER),
    make_entry(**ROWER, medal="NA"),
    make_entry(**ROWER, medal=None),
    make_entry(**SKATER | {"event": "Short"}),
    make_entry(**SKATER),
    make_entry(**SKATING | UNKNOWN),
]

EXPECTED = {
    "age_by_sex": [(24, "F"), *[(27, "F"), (30, "M"), (20, "M")] * 2, (None, None)],
    "athlete_medals": [
        ("Ann", "Silver", 2),
        ("Bob", "Gold", 2),
        ("Ann", "Gold", 1),
        ("Cy", "Bronze", 1),
    ],
    "athletes_by_sex": [("F", 1), ("M", 2), (None, 1)],
    "athletes_per_season": [
        (2001, "Summer", 2),
        (2001, "Winter", 2),
        (2005, "Summer", 1),
    ],
    "avg_age_by_region_sex": [
        ("North", "F", 26.0),
        (None, "M", 25.0),
        (None, None, None),
    ],
    "avg_height_by_region_sex": [
        (None, "M", 185.0),
        (None, None, 170.0),
        ("North", "F", 170.0),
    ],
    "avg_weight_by_region_sex": [
        (None, "M", 80.5),
        ("North", "F", 62.0),
        (None, None, 60.0),
    ],
    "city_games": [
        ("Northport", "2001 Summer", 1),
        ("Northport", "2001 Winter", 1),
        ("Twinford", "2005 Summer", 1),
        ("Northport", None, 0),
    ],
    "entries_by_sport_sex": [
        ("Rowing", "F", 3),
        ("Rowing", "M", 2),
        ("Skating", "M", 2),
        ("Skating", None, 0),
    ],
    "entries_by_year_sex": [
        (2001, None, 0),
        (2001, "F", 1),
        (2001, "M", 4),
        (2005, "F", 2),
    ],
    "entries_per_event": [("Single", 1), ("Pair", 4), ("Short", 1), ("Long", 2)],
    "entries_per_name": [("Cy", 0), ("Ann", 3), ("Bob", 4)],
    "events_per_games": [
        ("2001 Summer", 2),
        ("2001 Winter", 2),
        (None, 1),
        ("2005 Summer", 1),
    ],
    "height_by_sex": [
        *[(170.0, "F")] * 3,
        *[(190.0, "M"), (180.0, "M")] * 2,
        (170.0, None),
    ],
    "medals_by_team": [("Northland", 3), ("Southland", 3)],
    "medals_by_year": [(2001, "Bronze", 1), (2001, "Gold", 3), (2005, "Silver", 2)],
    "physique_by_region": [
        ("NOR", "North", 26.0, 170.0, 62.0),
        ("SOU", None, 25.0, 182.0, 221 / 3),
    ],
    "shared_names": [("Bob", 2), ("Ann", 1), ("Cy", 1)],
    "sport_sex_counts": [("Rowing", 1, 1), ("Skating", 1, 0)],
    "sports_per_season": [
        (2001, "Summer", 1),
        (2001, "Winter", 1),
        (2005, "Summer", 1),
    ],
    "team_medal_breakdown": [
        ("Southland", "Gold", 2),
        ("Southland", "Bronze", 1),
        ("Southland", None, 0),
    ],
    "teams_per_games": [
        ("2001 Summer", 2),
        (None, 1),
        ("2001 Winter", 1),
        ("2005 Summer", 1),
    ],
    "top_teams": [("Northland", 3), ("Southland", 3)],
    "weight_by_sex": [
        (60.0, "F"),
        *[(63.0, "F"), (None, "M"), (80.5, "M")] * 2,
        (60.0, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    hosts = [
        ("Northport", "North"),
        ("Northport", "North"),
        ("Twinford", "A"),
        ("Twinford", "B"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        athlete_events=ENTRIES,
        noc_regions=[("NOR", "North"), ("SOU", "NA")],
        host_cities=hosts,
    )


@pytest.mark.parametrize("name", [analysis.__name__ for analysis in PUBLISHED_ANALYSES])
def test_analysis_returns_expected_rows(spark, data_dir, name):
    options = {"teams": ["Southland"]} if name == "team_medal_breakdown" else {}
    assert_same_rows(
        getattr(exploration, name)(spark, data_dir, **options), EXPECTED[name]
    )


def test_top_teams_breaks_ties_alphabetically(spark, data_dir):
    assert to_tuples(exploration.top_teams(spark, data_dir, k=1)) == [("Northland", 3)]
