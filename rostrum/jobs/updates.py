"""Batch and streaming jobs that update warehouse tables with new entries and feed messages.

When rerun with the same ``warehouse_dir``, each job resumes from the existing table.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rostrum.plans import feed, standings, upkeep
from rostrum.plans.archive import Archive, read_raw_entries
from rostrum.session import run_concurrently
from rostrum.sources.checkpoints import checkpoint
from rostrum.sources.tables import scan_table, stream_table
from rostrum.sources.warehouse import Warehouse
from rostrum.streaming import live_tables

log = logging.getLogger(__name__)


def append_late_entries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append late-arriving entries to ``distinct_entries_to_date`` without rebuilding it."""
    archive = Archive(spark, data_dir)
    table = Warehouse(spark, warehouse_dir).table("distinct_entries_to_date")
    if not table.exists():
        table.replace(archive.distinct())
    late_entries = feed.added_entries(scan_table(spark, data_dir, "entry_feed"))
    n_inserted = upkeep.append_entries(
        table, late_entries, archive.regions, archive.hosts
    )
    log.info("%d late rows inserted", n_inserted)
    return table.read()


def merge_entry_corrections(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the feed into ``corrected_entries``; invalid messages go to ``unusable_messages``."""
    warehouse = Warehouse(spark, warehouse_dir)
    messages = scan_table(spark, data_dir, "entry_feed")
    table = warehouse.table("corrected_entries")

    def merge_corrections() -> None:
        if not table.exists():
            table.replace(read_raw_entries(spark, data_dir))
        upkeep.merge_messages(table, messages)

    invalid = messages.filter(~feed.is_valid_message())
    run_concurrently(
        spark,
        merge_corrections,
        partial(warehouse.table("unusable_messages").replace, invalid),
    )
    return table.read()


def restate_medal_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``medal_table`` with the feed's corrections and return the changed standings."""
    entries = read_raw_entries(spark, data_dir)
    messages = scan_table(spark, data_dir, "entry_feed")
    table = Warehouse(spark, warehouse_dir).table("medal_table")
    original_standings = checkpoint(standings.medal_table(entries))
    if not table.exists():
        table.replace(original_standings)
    table.replace(standings.medal_table(upkeep.corrected_entries(entries, messages)))
    return standings.changed_standings(original_standings, table.read())


def stream_clean_entries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich, deduplicate and clean newly reported entries into ``reported_clean_entries``."""
    archive = Archive(spark, data_dir)
    table = Warehouse(spark, warehouse_dir).table("reported_clean_entries")
    messages = stream_table(spark, data_dir, "entry_feed")
    query = live_tables.follow_clean_entries(
        messages, archive.regions, archive.hosts, table
    )
    query.awaitTermination()
    return table.read()


def stream_current_entries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of every reported entry in ``current_entries``."""
    table = Warehouse(spark, warehouse_dir).table("current_entries")
    messages = stream_table(spark, data_dir, "entry_feed")
    live_tables.follow_current_entries(messages, table).awaitTermination()
    return table.read()


def stream_daily_feed_quality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track daily feed volume, missing values and unknown codes in ``daily_feed_quality``."""
    table = Warehouse(spark, warehouse_dir).table("daily_feed_quality")
    messages = stream_table(spark, data_dir, "entry_feed")
    regions = scan_table(spark, data_dir, "noc_regions")
    live_tables.stream_daily_quality(messages, regions, table).awaitTermination()
    return table.read()


def stream_medals_by_team(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain medal counts per team in ``team_standings``, counting duplicate rows once."""
    table = Warehouse(spark, warehouse_dir).table("team_standings")
    entries = stream_table(spark, data_dir, "athlete_events")
    live_tables.stream_team_standings(entries, table).awaitTermination()
    return table.read()
