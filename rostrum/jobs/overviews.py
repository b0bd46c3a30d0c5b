"""Summary aggregates by edition, sport, committee and region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from rostrum.functions.numbers import safe_divide
from rostrum.operators import aggregates
from rostrum.operators.changes import latest_per_key
from rostrum.operators.ordering import top_k
from rostrum.operators.profile import min_max
from rostrum.plans.archive import Archive, read_raw_entries
from rostrum.plans.entries import (
    MEASURES,
    is_plausible,
    medal_kinds,
    with_numeric_measures,
    won_medal,
)
from rostrum.sources.tables import create_temp_view


def entries_per_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean entries per edition."""
    return aggregates.count_by(Archive(spark, data_dir).clean("games"), ["games"])


def entries_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean entries per season and decade."""
    clean_entries = Archive(spark, data_dir).clean("season", "year")
    return aggregates.histogram(clean_entries, "year", ["season"], 10)


def entries_per_host_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean entries per host country, using SQL on the ``hosted_entries`` temp view."""
    create_temp_view(
        Archive(spark, data_dir).clean("games", "city", "country"), "hosted_entries"
    )
    return spark.sql(
        "SELECT country, count(*) AS n_entries FROM hosted_entries GROUP BY country"
    )


def committees_per_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct committees per edition."""
    entries = read_raw_entries(spark, data_dir)
    return aggregates.count_distinct_by(entries, ["games"], "noc", "n_committees")


def medals_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold, silver and bronze entries per region, including its former committees."""
    medalists = Archive(spark, data_dir).clean("region", "medal").filter(won_medal())
    return aggregates.conditional_counts(medalists, ["region"], medal_kinds())


def medal_rate_by_committee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each committee's clean entries that won a medal."""
    clean_entries = Archive(spark, data_dir).clean("noc", "medal")
    conditions = {"n_entries": lit(True), "n_medals": won_medal()}
    counts = aggregates.conditional_counts(clean_entries, ["noc"], conditions)
    return counts.withColumn("medal_rate", safe_divide("n_medals", "n_entries"))


def physique_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean age, height and weight per sport and sex."""
    clean_entries = Archive(spark, data_dir).clean("sport", "sex", *MEASURES)
    return aggregates.mean_by(clean_entries, ["sport", "sex"], MEASURES)


def ranges_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min and max year and athlete age per sport."""
    entries = with_numeric_measures(read_raw_entries(spark, data_dir))
    return min_max(entries, ["year", "age"], by=["sport"])


def oldest_medalists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` oldest medalists, one row per athlete, ignoring implausible ages."""
    entries = with_numeric_measures(read_raw_entries(spark, data_dir))
    medalists = entries.filter(won_medal() & is_plausible("age") & isnotnull("id"))
    appearances = medalists.select("id", "name", "games", "sport", "age")
    return top_k(latest_per_key(appearances, ["id"], ["age"]), "age", k)
