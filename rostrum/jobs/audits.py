"""Data quality audits for invalid, duplicate and conflicting entries, and lookup mismatches."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rostrum.functions.conditions import NA
from rostrum.operators import duplicates, joins
from rostrum.operators.aggregates import find_dependency_violations
from rostrum.operators.filters import filter_equals, filter_in, filter_not_null
from rostrum.operators.reshape import union_all
from rostrum.plans import preparation, quality
from rostrum.plans.archive import Archive, read_raw_entries
from rostrum.plans.entries import ENTRY_KEY
from rostrum.session import run_concurrently
from rostrum.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default athlete ids for athlete_lookup.
SPOT_CHECK_IDS = (704, 2449)


def validate_entries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split raw entries into ``valid_entries`` and ``quarantined_entries``; return the latter."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    validated_df = quality.validate(archive.entries, archive.regions, archive.hosts)
    is_valid = col("failed_rules") == ""

    def write_quarantined() -> DataFrame:
        invalid_df = warehouse.materialize(
            validated_df.filter(~is_valid), "quarantined_entries"
        )
        log.info(
            "failures per rule: %s",
            quality.failures_per_rule(invalid_df).first().asDict(),
        )
        return invalid_df

    valid_df = validated_df.filter(is_valid).drop("failed_rules")
    write_valid = partial(warehouse.table("valid_entries").replace, valid_df)
    quarantined_df, _ = run_concurrently(spark, write_quarantined, write_valid)
    return quarantined_df


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many entries each lookup join would fan out or leave unmatched."""
    archive = Archive(spark, data_dir)
    lookups = {
        "noc_regions": (archive.regions, "noc"),
        "host_cities": (archive.hosts, "city"),
        "host_countries": (archive.host_countries(), "city"),
    }
    return union_all(
        joins.join_audit(archive.entries, df, key).select(
            lit(name).alias("lookup_name"), "*"
        )
        for name, (df, key) in lookups.items()
    )


def unmatched_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List NOC codes and cities missing from the lookup tables, and unused lookup keys."""
    archive = Archive(spark, data_dir)
    return quality.unmatched_lookup_keys(
        archive.entries, archive.regions, archive.hosts
    )


def recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the regions and countries recoded by the conform stage, with affected row counts."""
    archive = Archive(spark, data_dir)
    return quality.recode_audit(archive.entries, archive.regions, archive.hosts)


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate conformed entries that have a non-null athlete id."""
    non_null_id_df = filter_not_null(Archive(spark, data_dir).conformed(), "id")
    return duplicates.find_duplicates(non_null_id_df)


def conflicting_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries with the same key but different values, which exact deduplication misses."""
    non_null_key_df = filter_not_null(read_raw_entries(spark, data_dir), *ENTRY_KEY)
    return duplicates.find_conflicts(non_null_key_df, ENTRY_KEY)


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependency violations in the raw entries.

    Covers editions with multiple cities, shared names, and athletes with multiple names or sexes.
    """
    return quality.dependency_violations(read_raw_entries(spark, data_dir))


def shared_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names shared by multiple NOCs, whose results are merged in team rankings."""
    return find_dependency_violations(
        read_raw_entries(spark, data_dir), ["team"], "noc"
    )


def athlete_lookup(
    spark: SparkSession, data_dir: str, ids: Sequence[int] = SPOT_CHECK_IDS
) -> DataFrame:
    """Fetch all conformed entries for the given athletes, including duplicates."""
    return filter_in(Archive(spark, data_dir).conformed(), "id", ids)


def entries_with_unknown_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct entries whose region is still 'NA' after recoding."""
    unknown_region_df = filter_equals(
        Archive(spark, data_dir).conformed(), "region", NA
    )
    return duplicates.drop_duplicates(unknown_region_df)


def entries_with_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clean entries whose NOC has non-null ``notes``."""
    with_notes_df = filter_not_null(Archive(spark, data_dir).conformed(), "notes")
    return preparation.clean(duplicates.drop_duplicates(with_notes_df))
