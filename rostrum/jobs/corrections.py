"""Jobs that detect errors in raw entries and suggest corrections, without writing any tables."""

from pyspark.sql import DataFrame, SparkSession

from rostrum.plans import repairs
from rostrum.plans.archive import Archive, read_raw_entries


def repair_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair measurements that have unit suffixes, decimal commas, ranges or the wrong unit."""
    return repairs.repair_measures(read_raw_entries(spark, data_dir))


def birth_year_conflicts(
    spark: SparkSession, data_dir: str, tolerance: int = 2
) -> DataFrame:
    """Find entries whose implied birth year conflicts with the athlete's other entries."""
    return repairs.birth_year_conflicts(read_raw_entries(spark, data_dir), tolerance)


def irregular_podiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contests with missing or excess medals."""
    return repairs.irregular_podiums(read_raw_entries(spark, data_dir))


def suggest_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely lookup key for each unmatched NOC code or city."""
    archive = Archive(spark, data_dir)
    return repairs.suggest_lookup_keys(archive.entries, archive.regions, archive.hosts)
