"""Profiling of inputs and preparation stages: row counts, missing values, cardinality, ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rostrum.operators import gaps, profile, sketches
from rostrum.operators.duplicates import distinct_values
from rostrum.operators.layout import partition_profile
from rostrum.operators.reshape import fan_out, union_all
from rostrum.plans import preparation, quality
from rostrum.plans.archive import Archive, read_raw_entries
from rostrum.plans.entries import MEASURES, with_numeric_measures
from rostrum.sources.tables import scan_table

SOURCE_TABLES = ("athlete_events", "noc_regions", "host_cities")
NUMERIC_COLUMNS = ("year", *MEASURES)
STAGES = ("conformed", "distinct")

# Maps each profiled column to the output alias of its distinct count.
DISTINCT_COUNT_ALIASES = {
    "id": "ids",
    "name": "names",
    "sex": "sex",
    "team": "teams",
    "noc": "nocs",
    "region": "regions",
    "sport": "sports",
    "event": "events",
    "games": "games",
    "city": "cities",
    "country": "countries",
    "year": "years",
    "season": "season",
    "medal": "medals",
}


def entry_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw entries."""
    return profile.row_count(read_raw_entries(spark, data_dir))


def entry_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw entries per input partition to reveal skewed file sizes."""
    return partition_profile(read_raw_entries(spark, data_dir))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column and row counts of each input table and stage."""
    archive = Archive(spark, data_dir)
    lookups = {
        "noc_regions": archive.regions,
        "host_cities": archive.hosts,
        "host_countries": archive.host_countries(),
    }
    stages = (
        {"table_name": name, "n_columns": len(columns), "n_rows": col(count_column)}
        for name, columns, count_column in (
            ("athlete_events", archive.entries.columns, "raw"),
            ("joined", archive.joined().columns, "joined"),
            ("conformed", preparation.FINAL_COLUMNS, "joined"),
            ("distinct", preparation.FINAL_COLUMNS, "distinct"),
        )
    )
    row_counts = quality.stage_row_counts(archive.entries, archive.hosts)
    return profile.table_inventory(lookups).unionByName(fan_out(row_counts, stages))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every input column: position, stored type and value count."""
    return union_all(
        profile.column_profile(
            scan_table(spark, data_dir, name, as_stored=True)
        ).select(lit(name).alias("table_name"), "*")
        for name in SOURCE_TABLES
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column, before and after deduplication."""
    return gaps.null_counts(Archive(spark, data_dir).conformed(), stages=STAGES)


def empty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or empty values in every column, before and after deduplication."""
    return gaps.empty_counts(Archive(spark, data_dir).conformed(), stages=STAGES)


def sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or 'NA' values in every column of the distinct stage."""
    counts = gaps.sentinel_counts(Archive(spark, data_dir).conformed(), stages=STAGES)
    return counts.filter(col("stage") == "distinct").drop("stage")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and cardinality per column, before and after deduplication."""
    return gaps.quality_report(Archive(spark, data_dir).conformed(), STAGES)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for the clean columns in ``DISTINCT_COUNT_ALIASES``."""
    entries = preparation.clear_sentinels(Archive(spark, data_dir).conformed())
    return profile.distinct_counts(entries, list(DISTINCT_COUNT_ALIASES)).toDF(
        *DISTINCT_COUNT_ALIASES.values()
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column, as a cheap initial profile."""
    return sketches.approx_distinct_counts(read_raw_entries(spark, data_dir))


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct host cities in the raw entries."""
    return distinct_values(read_raw_entries(spark, data_dir), ["city"])


def measure_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numeric min and max of year, age, height and weight."""
    return profile.min_max(
        with_numeric_measures(read_raw_entries(spark, data_dir)), NUMERIC_COLUMNS
    )


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and range of the clean year and measure columns."""
    return profile.summary_stats(Archive(spark, data_dir).clean(*NUMERIC_COLUMNS))
