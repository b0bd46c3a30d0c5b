"""Tables that are updated incrementally as entries and messages arrive.

Each function starts or resumes one query; for ``every``, see :mod:`rostrum.streaming.sinks`.
Arrival order, duplicate deliveries, batching and restarts do not affect the resulting table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rostrum.functions.conditions import NA
from rostrum.operators.duplicates import with_row_fingerprint
from rostrum.plans import feed, preparation
from rostrum.plans.entries import ENTRY_KEY, medal_kinds
from rostrum.sources.schemas import ENTRY_COLUMNS
from rostrum.sources.warehouse import Table
from rostrum.streaming import sinks
from rostrum.streaming.state import deduplicate_stream


def follow_clean_entries(
    messages: DataFrame,
    regions: DataFrame,
    hosts: DataFrame,
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate, enrich and clean newly added entries, then append them to ``table``."""
    new_entries = deduplicate_stream(feed.added_entries(messages))
    enriched = preparation.with_host_country(
        preparation.with_region(new_entries, regions), hosts
    )
    cleaned = preparation.clean(enriched.select(*preparation.FINAL_COLUMNS))
    return sinks.append_rows(cleaned, table, every)


def stream_team_standings(
    entries: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain running counts of distinct entries and medals per team in ``table``."""
    conditions = {
        "n_entries": lit(True),
        **medal_kinds(),
        "medal_count": col("medal") != NA,
    }
    new_entries = deduplicate_stream(with_row_fingerprint(entries, ["team", "medal"]))
    return sinks.maintain_running_counts(
        new_entries, table, ["team"], conditions, every
    )


def stream_daily_quality(
    messages: DataFrame, regions: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain running counts of messages and data quality issues per send date in ``table``."""
    new_messages = deduplicate_stream(feed.quality_flags(messages, regions)).drop(
        "message_id"
    )
    conditions = {
        name: col(name) for name in new_messages.columns if name != "sent_day"
    }
    return sinks.maintain_running_counts(
        new_messages, table, ["sent_day"], conditions, every
    )


def follow_current_entries(
    messages: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each entry into ``table``, along with its ``message_id``.

    Withdrawals remain in the state store as tombstones, so an older message cannot restore a
    deleted row. The table is bucketed by edition because most messages affect the latest one.
    """
    is_delete = feed.is_withdrawal().alias("is_delete")
    changes = feed.latest_messages(messages).select(
        "message_id", *ENTRY_COLUMNS, is_delete
    )
    return sinks.upsert_rows(changes, table, ENTRY_KEY, "games", every)
