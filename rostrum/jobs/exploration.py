"""Jobs that run a single standard analysis directly on the input tables.

Each job uses the cheapest input that gives the same result as the clean table. Distinct counts use
raw entries, since duplicates and lookup joins cannot affect them; other jobs select only the clean
columns they need. To run many analyses, materialize the clean table once: see ``publish_analyses``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rostrum.operators.filters import filter_equals, filter_not_null
from rostrum.plans import analyses
from rostrum.plans.archive import Archive, read_raw_entries
from rostrum.plans.entries import MEASURES
from rostrum.plans.preparation import clear_sentinels
from rostrum.sources.tables import create_temp_view


def medals_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all teams by the medals that their entries won."""
    return analyses.medals_by_team(_teams_and_medals(Archive(spark, data_dir)))


def top_teams(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the teams with the most medals."""
    return analyses.top_teams(_teams_and_medals(Archive(spark, data_dir)), k)


def team_medal_breakdown(
    spark: SparkSession, data_dir: str, teams: Sequence[str] = analyses.FEATURED_TEAMS
) -> DataFrame:
    """Count medals by type for the given teams."""
    return analyses.team_medal_breakdown(
        _teams_and_medals(Archive(spark, data_dir)), teams
    )


def medals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count medals of each type per year."""
    return analyses.medals_by_year(
        Archive(spark, data_dir).of_medalists().clean("year", "medal")
    )


def athlete_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank athlete names by medal counts of each type."""
    return analyses.athlete_medals(
        Archive(spark, data_dir).of_medalists().clean("name", "medal")
    )


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct athletes per name."""
    return analyses.shared_names(read_raw_entries(spark, data_dir))


def entries_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per athlete name, to check that each has at least one."""
    return analyses.entries_per_name(Archive(spark, data_dir).clean("name", "games"))


def entries_per_event(
    spark: SparkSession, data_dir: str, view: str | None = "clean_entry_events"
) -> DataFrame:
    """Count entries per event, optionally exposing the input to SQL as the temp view ``view``."""
    events_df = Archive(spark, data_dir).clean("event")
    return analyses.entries_per_event(
        create_temp_view(events_df, view) if view else events_df
    )


def city_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the editions hosted by each city."""
    return analyses.city_games(read_raw_entries(spark, data_dir))


def teams_per_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct teams per edition."""
    return analyses.teams_per_games(read_raw_entries(spark, data_dir))


def events_per_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events per edition."""
    return analyses.events_per_games(read_raw_entries(spark, data_dir))


def athletes_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct athletes per year and season."""
    return analyses.athletes_per_season(read_raw_entries(spark, data_dir))


def sports_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sports per year and season."""
    return analyses.sports_per_season(read_raw_entries(spark, data_dir))


def athletes_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct athletes by sex."""
    return analyses.athletes_by_sex(read_raw_entries(spark, data_dir))


def entries_by_year_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by year and sex."""
    return analyses.entries_by_year_sex(Archive(spark, data_dir).clean("year", "sex"))


def entries_by_sport_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by sport and sex."""
    return analyses.entries_by_sport_sex(Archive(spark, data_dir).clean("sport", "sex"))


def sport_sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count male and female athletes per sport."""
    return analyses.sport_sex_counts(read_raw_entries(spark, data_dir))


def sport_sex_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute female-to-male and male-to-female athlete ratios per sport."""
    return analyses.sport_sex_ratios(read_raw_entries(spark, data_dir))


def physique_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean age, height and weight per NOC and region."""
    return analyses.physique_by_region(
        Archive(spark, data_dir).clean("noc", "region", *MEASURES)
    )


def avg_age_by_region_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (region, sex) groups by mean age."""
    clean_df = Archive(spark, data_dir).clean("region", "sex", "age")
    return analyses.avg_age_by_region_sex(clean_df)


def avg_height_by_region_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (region, sex) groups by mean height."""
    clean_df = Archive(spark, data_dir).clean("region", "sex", "height")
    return analyses.avg_height_by_region_sex(clean_df)


def avg_weight_by_region_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (region, sex) groups by mean weight."""
    clean_df = Archive(spark, data_dir).clean("region", "sex", "weight")
    return analyses.avg_weight_by_region_sex(clean_df)


def age_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every clean entry's age and sex."""
    return analyses.age_by_sex(Archive(spark, data_dir).clean("age", "sex"))


def height_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every clean entry's height and sex."""
    return analyses.height_by_sex(Archive(spark, data_dir).clean("height", "sex"))


def weight_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every clean entry's weight and sex."""
    return analyses.weight_by_sex(Archive(spark, data_dir).clean("weight", "sex"))


def _teams_and_medals(archive: Archive) -> DataFrame:
    """Union the clean medal entries with the raw non-medal entries.

    Non-medal entries add nothing to medal counts, so they do not need deduplication.
    """
    non_medal_df = filter_equals(
        clear_sentinels(archive.entries.select("team", "medal")), "medal", None
    )
    return filter_not_null(archive.clean("team", "medal"), "medal").unionByName(
        non_medal_df
    )
