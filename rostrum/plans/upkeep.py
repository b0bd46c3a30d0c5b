"""Build and update warehouse tables. Every step is idempotent and safe to rerun if interrupted."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rostrum.functions.conditions import NA
from rostrum.operators.aggregates import conditional_counts
from rostrum.operators.changes import find_new_rows, apply_changes
from rostrum.operators.duplicates import drop_duplicates
from rostrum.plans import analyses, feed, preparation
from rostrum.plans.entries import ENTRY_KEY
from rostrum.session import run_concurrently
from rostrum.sources.checkpoints import checkpoint
from rostrum.sources.warehouse import Table, Warehouse

HOST_COUNTRIES = "host_countries"
JOINED = "joined_entries"
CONFORMED = "conformed_entries"
DISTINCT = "distinct_entries"
CLEAN = "clean_entries"


def build_all_stages(
    entries: DataFrame, regions: DataFrame, hosts: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Materialize each preparation stage from an upstream table and return the row counts.

    The conformed and distinct tables have 'NA' replaced with null on write, to avoid rewriting
    them later. Both are therefore derived from the joined table, which still contains 'NA'.
    """
    counts = {}

    def write_stage(name: str, df: DataFrame) -> DataFrame:
        table = warehouse.table(name)
        counts[name] = table.replace(df)
        return table.read()

    def write_distinct_and_clean() -> None:
        distinct_df = write_stage(
            DISTINCT, preparation.clear_sentinels(drop_duplicates(conformed))
        )
        write_stage(CLEAN, preparation.clean(distinct_df))

    countries = write_stage(HOST_COUNTRIES, preparation.host_countries(hosts))
    joined = write_stage(JOINED, preparation.join_lookups(entries, regions, countries))
    conformed = preparation.conform(joined)
    write_conformed = partial(
        write_stage, CONFORMED, preparation.clear_sentinels(conformed)
    )
    run_concurrently(warehouse.spark, write_conformed, write_distinct_and_clean)
    return counts


def publish_analyses(clean_df: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Write each published analysis to a table of the same name and return the row counts."""

    def publish(analysis) -> tuple[str, int]:
        return analysis.__name__, warehouse.table(analysis.__name__).replace(
            analysis(clean_df)
        )

    actions = [partial(publish, analysis) for analysis in analyses.PUBLISHED_ANALYSES]
    return dict(run_concurrently(warehouse.spark, *actions))


def clear_stored_sentinels(table: Table) -> dict[str, int]:
    """Replace 'NA' with null in a table's medal and region; return the replacements per column.

    The table is not rewritten if there is nothing to replace.
    """
    df = table.read()
    is_sentinel = {name: col(name) == NA for name in preparation.SENTINEL_COLUMNS}
    sentinel_counts = conditional_counts(df, [], is_sentinel).first().asDict()
    if any(sentinel_counts.values()):
        table.replace(preparation.clear_sentinels(df))
    return sentinel_counts


def append_entries(
    table: Table, entries: DataFrame, regions: DataFrame, hosts: DataFrame
) -> int:
    """Conform raw ``entries``, append new rows to a distinct table and return the number added.

    The table must still contain its 'NA' sentinels, or existing entries would fail to match.
    """
    joined = preparation.join_lookups(
        entries, regions, preparation.host_countries(hosts)
    )
    return table.append(find_new_rows(table.read(), preparation.conform(joined)))


def merge_messages(table: Table, messages: DataFrame) -> int:
    """Merge each entry's latest message into a raw entries table and return its new row count."""
    return table.replace(corrected_entries(table.read(), messages))


def corrected_entries(entries: DataFrame, messages: DataFrame) -> DataFrame:
    """Return raw entries with the latest message per entry applied as an upsert or delete."""
    latest = checkpoint(feed.latest_messages(messages))
    return apply_changes(entries, latest, ENTRY_KEY, feed.is_withdrawal())
