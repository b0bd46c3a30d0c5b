"""Row-level extracts and small reference tables for downstream tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostrum.functions.keys import composite_key
from rostrum.operators.cleaning import replace_values, select_columns
from rostrum.operators.duplicates import distinct_values, drop_duplicates
from rostrum.operators.filters import filter_equals, filter_in, filter_not_null
from rostrum.operators.joins import build_lookup, enrich, left_lookup
from rostrum.operators.layout import repartition_table
from rostrum.operators.ordering import sort_by
from rostrum.operators.skew import estimate_task_count
from rostrum.plans import preparation
from rostrum.plans.analyses import FEATURED_TEAMS
from rostrum.plans.archive import Archive, read_raw_entries
from rostrum.plans.entries import with_numeric_measures

# Row count multiplier for sizing sort tasks, since sorting buffers full rows in memory.
_SORT_WEIGHT = 3


def all_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw entries unchanged."""
    return read_raw_entries(spark, data_dir)


def unrepeated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw entries with exact duplicates removed."""
    return drop_duplicates(read_raw_entries(spark, data_dir))


def typed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw entries with age, height and weight parsed as numbers."""
    return with_numeric_measures(read_raw_entries(spark, data_dir))


def entries_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw entries sorted by year, edition, event and athlete."""
    entries_df = read_raw_entries(spark, data_dir)
    return sort_by(
        drop_duplicates(entries_df),
        "year",
        tie_break=["games", "event", "id", "name"],
        n_partitions=estimate_task_count(spark, _SORT_WEIGHT * entries_df.count()),
    )


def repartitioned_entries(
    spark: SparkSession, data_dir: str, n_partitions: int | None = None
) -> DataFrame:
    """Repartition the raw entries evenly.

    Defaults to one partition per cluster core, or more if needed to keep each partition within
    ``spark.rostrum.rowsPerTask``.
    """
    entries_df = read_raw_entries(spark, data_dir)
    return repartition_table(
        entries_df, n_partitions or estimate_task_count(spark, entries_df.count())
    )


def start_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each entry's athlete, NOC, edition and event, using descriptive column names."""
    aliases = {
        "id": "athlete_id",
        "name": "athlete",
        "noc": "committee",
        "games": "edition",
    }
    return select_columns(
        read_raw_entries(spark, data_dir), [*aliases, "event"], aliases
    )


def athlete_committee_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``id_noc``, a composite key of athlete id and NOC, to the raw entries."""
    return read_raw_entries(spark, data_dir).withColumn(
        "id_noc", composite_key(["id", "noc"])
    )


def entries_with_listed_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw entries with region and notes from the NOC lookup, without recoding."""
    archive = Archive(spark, data_dir)
    return left_lookup(archive.entries, archive.regions, "noc")


def entries_with_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw entries with the NOC's region and the host city's continent.

    If a city maps to two continents, the join duplicates its entries.
    """
    archive = Archive(spark, data_dir)
    continents_df = build_lookup(archive.hosts, "city", "continent")
    return enrich(
        archive.entries,
        [(archive.regions.drop("notes"), "noc"), (continents_df, "city")],
    )


def cleared_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conformed entries with 'NA' medals and regions set to null, keeping duplicates."""
    return preparation.clear_sentinels(Archive(spark, data_dir).conformed())


def medal_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean entries that won a medal."""
    return Archive(spark, data_dir).of_medalists().clean()


def gold_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean entries that won gold."""
    archive = Archive(spark, data_dir)
    return archive.of(filter_equals(archive.entries, "medal", "Gold")).clean()


def team_entries(
    spark: SparkSession, data_dir: str, teams: Sequence[str] = FEATURED_TEAMS
) -> DataFrame:
    """Return the clean entries for the given teams."""
    return filter_in(Archive(spark, data_dir).clean(), "team", teams)


def event_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (sport, event) pairs."""
    return distinct_values(read_raw_entries(spark, data_dir), ["sport", "event"])


def contest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (games, event) pairs with a composite ``contest`` key."""
    contests_df = distinct_values(read_raw_entries(spark, data_dir), ["games", "event"])
    return contests_df.withColumn("contest", composite_key(["games", "event"], ": "))


def athlete_committees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table that maps athlete ids to the NOCs they represented."""
    return build_lookup(
        filter_not_null(read_raw_entries(spark, data_dir), "id"), "id", "noc"
    )


def team_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (noc, team) pairs with their original and conformed regions."""
    archive = Archive(spark, data_dir)
    teams_df = distinct_values(archive.entries, ["noc", "team"])
    regions_df = archive.regions.withColumn("listed_region", col("region"))
    return preparation.with_region(teams_df, regions_df).select(
        "noc", "team", "listed_region", "region"
    )


def edition_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's host cities and countries, using current country names."""
    archive = Archive(spark, data_dir)
    cities_df = distinct_values(archive.entries, ["games", "city"])
    hosts_df = left_lookup(cities_df, archive.host_countries(), "city")
    recoded_df = replace_values(hosts_df, "country", preparation.COUNTRY_SUCCESSORS)
    return distinct_values(recoded_df, ["games", "city", "country"])
