"""Record linkage and teammate network jobs for athlete ids."""

from pyspark.sql import DataFrame, SparkSession

from rostrum.plans import identity, name_variants
from rostrum.plans.archive import read_raw_entries


def link_athlete_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link ids that likely belong to one person, without merging people who only share a name."""
    return identity.link_athlete_ids(read_raw_entries(spark, data_dir))


def match_name_variants(
    spark: SparkSession, data_dir: str, max_birth_gap: int = 2
) -> DataFrame:
    """Find likely duplicate athletes registered under different spellings of a name."""
    return name_variants.find_variants(read_raw_entries(spark, data_dir), max_birth_gap)


def squad_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group athletes into networks of teammates across events and editions."""
    return identity.squad_networks(read_raw_entries(spark, data_dir))
