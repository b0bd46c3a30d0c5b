"""The 24 standard exploratory analyses, each computed from the cleaned entries.

The grain is one row per entry. A team medal counts once per member, and means weight athletes by
their number of entries. In the cleaned table, any non-null ``medal`` value counts as a medal.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rostrum.functions.numbers import safe_divide
from rostrum.operators.aggregates import (
    conditional_counts,
    count_by,
    count_distinct_by,
    mean_by,
)
from rostrum.operators.duplicates import distinct_values
from rostrum.operators.filters import filter_in, filter_not_null
from rostrum.operators.ordering import sort_by, top_k
from rostrum.plans.entries import MEASURES

# Default teams for the medal breakdown.
FEATURED_TEAMS = (
    "United States",
    "Soviet Union",
    "Germany",
    "Great Britain",
    "France",
    "Italy",
    "Sweden",
    "Australia",
    "Canada",
    "Hungary",
)


def medals_by_team(clean: DataFrame) -> DataFrame:
    """Count medals per team, sorted descending; teams without medals get 0."""
    return sort_by(_medal_counts(clean, "team"), "medal_count", descending=True)


def top_teams(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` teams by medal count, breaking ties by team name."""
    return top_k(_medal_counts(clean, "team"), "medal_count", k)


def team_medal_breakdown(
    clean: DataFrame, teams: Sequence[str] = FEATURED_TEAMS
) -> DataFrame:
    """Count medals by type for ``teams``; non-medal entries yield a null medal with count 0."""
    counts = _medal_counts(filter_in(clean, "team", teams), "team", "medal")
    return sort_by(counts, "medal_count", descending=True)


def medals_by_year(clean: DataFrame) -> DataFrame:
    """Count medals by year and type, combining both seasons."""
    return sort_by(
        _medal_counts(filter_not_null(clean, "medal"), "year", "medal"), "year"
    )


def athlete_medals(clean: DataFrame) -> DataFrame:
    """Count medals by name and type, sorted descending. Athletes sharing a name are combined."""
    counts = _medal_counts(filter_not_null(clean, "medal"), "name", "medal")
    return sort_by(counts, "medal_count", descending=True)


def shared_names(clean: DataFrame) -> DataFrame:
    """Count distinct athletes per name, sorted descending."""
    return sort_by(
        count_distinct_by(clean, ["name"], "id", "count"), "count", descending=True
    )


def entries_per_name(clean: DataFrame) -> DataFrame:
    """Count entries with non-null ``games`` per name, sorted ascending to surface zero counts."""
    return sort_by(count_by(clean, ["name"], "games", "games_count"), "games_count")


def entries_per_event(clean: DataFrame) -> DataFrame:
    """Count entries per event across all editions."""
    return count_by(clean, ["event"])


def city_games(clean: DataFrame) -> DataFrame:
    """List host city and edition pairs; the count is 1, or 0 if the edition is null."""
    counts = count_distinct_by(clean, ["city", "games"], "games", "game_count")
    return sort_by(counts, "game_count", descending=True)


def teams_per_games(clean: DataFrame) -> DataFrame:
    """Count distinct teams per edition, sorted descending."""
    counts = count_distinct_by(clean, ["games"], "team", "team_count")
    return sort_by(counts, "team_count", descending=True)


def events_per_games(clean: DataFrame) -> DataFrame:
    """Count distinct events per edition, sorted descending."""
    counts = count_distinct_by(clean, ["games"], "event", "event_count")
    return sort_by(counts, "event_count", descending=True)


def athletes_per_season(clean: DataFrame) -> DataFrame:
    """Count distinct athletes by year and season."""
    counts = count_distinct_by(clean, ["year", "season"], "id", "athlete_yearly_count")
    return sort_by(counts, "year")


def sports_per_season(clean: DataFrame) -> DataFrame:
    """Count distinct sports by year and season."""
    counts = count_distinct_by(
        clean, ["year", "season"], "sport", "sports_yearly_count"
    )
    return sort_by(counts, "year")


def athletes_by_sex(clean: DataFrame) -> DataFrame:
    """Count distinct athletes by sex."""
    return count_distinct_by(clean, ["sex"], "id", "gender_count")


def entries_by_year_sex(clean: DataFrame) -> DataFrame:
    """Count entries by year and sex; groups with a null sex get 0."""
    return sort_by(
        count_by(clean, ["year", "sex"], "sex", "gender_yearly_count"), "year"
    )


def entries_by_sport_sex(clean: DataFrame) -> DataFrame:
    """Count entries by sport and sex, sorted descending; groups with a null sex get 0."""
    counts = count_by(clean, ["sport", "sex"], "sex", "gender_count")
    return sort_by(counts, "gender_count", descending=True)


def sport_sex_counts(clean: DataFrame) -> DataFrame:
    """Count athletes of each sex per sport, by descending male count; 0 means single-sex."""
    return sort_by(
        _count_athletes_by_sport_and_sex(clean), "male_count", descending=True
    )


def sport_sex_ratios(clean: DataFrame) -> DataFrame:
    """Return male and female athlete counts per sport, with the ratio in both directions."""
    return _count_athletes_by_sport_and_sex(clean).withColumns(
        {
            "female_male_ratio": safe_divide("female_count", "male_count"),
            "male_female_ratio": safe_divide("male_count", "female_count"),
        }
    )


def physique_by_region(clean: DataFrame) -> DataFrame:
    """Compute mean age, height and weight by NOC and region."""
    return mean_by(clean, ["noc", "region"], MEASURES)


def avg_age_by_region_sex(clean: DataFrame) -> DataFrame:
    """Compute mean age by region and sex, sorted descending."""
    return _ranked_means(clean, "age")


def avg_height_by_region_sex(clean: DataFrame) -> DataFrame:
    """Compute mean height by region and sex, sorted descending."""
    return _ranked_means(clean, "height")


def avg_weight_by_region_sex(clean: DataFrame) -> DataFrame:
    """Compute mean weight by region and sex, sorted descending."""
    return _ranked_means(clean, "weight")


def age_by_sex(clean: DataFrame) -> DataFrame:
    """Select age and sex for every entry."""
    return clean.select("age", "sex")


def height_by_sex(clean: DataFrame) -> DataFrame:
    """Select height and sex for every entry."""
    return clean.select("height", "sex")


def weight_by_sex(clean: DataFrame) -> DataFrame:
    """Select weight and sex for every entry."""
    return clean.select("weight", "sex")


def _medal_counts(clean: DataFrame, *keys: str) -> DataFrame:
    return count_by(clean, keys, "medal", "medal_count")


def _count_athletes_by_sport_and_sex(clean: DataFrame) -> DataFrame:
    athletes = distinct_values(clean, ["id", "name", "sex", "sport"])
    conditions = {"male_count": col("sex") == "M", "female_count": col("sex") == "F"}
    return conditional_counts(athletes, ["sport"], conditions)


def _ranked_means(clean: DataFrame, measure: str) -> DataFrame:
    return sort_by(
        mean_by(clean, ["region", "sex"], [measure]), f"avg_{measure}", descending=True
    )


# Analyses that are published together, each under its function name.
PUBLISHED_ANALYSES = (
    age_by_sex,
    athlete_medals,
    athletes_by_sex,
    athletes_per_season,
    avg_age_by_region_sex,
    avg_height_by_region_sex,
    avg_weight_by_region_sex,
    city_games,
    entries_by_sport_sex,
    entries_by_year_sex,
    entries_per_event,
    entries_per_name,
    events_per_games,
    height_by_sex,
    medals_by_team,
    medals_by_year,
    physique_by_region,
    shared_names,
    sport_sex_counts,
    sports_per_season,
    team_medal_breakdown,
    teams_per_games,
    top_teams,
    weight_by_sex,
)
