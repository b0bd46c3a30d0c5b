"""Apply inserts, updates and deletes to a large table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from rostrum.operators.skew import Lookup
from rostrum.sources.checkpoints import checkpoint


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, treating nulls as earliest.

    Supports streaming DataFrames. Aggregating keeps one candidate per key in each task, whereas a
    window function would shuffle all of a key's rows to one partition.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def apply_changes(
    table: DataFrame, changes: DataFrame, keys: Sequence[str], is_delete: Column
) -> DataFrame:
    """Upsert ``changes`` into ``table``, deleting the keys for which ``is_delete`` is true.

    Each change replaces all existing rows for its key. ``changes`` must have one row per key and
    include every column of ``table``. It is read twice, since only its keys are joined to the table.
    """
    upserts = changes.filter(~is_delete.eqNullSafe(True)).select(*table.columns)
    return (
        Lookup(changes.select(*keys), keys)
        .filter_few(table, "anti")
        .unionByName(upserts)
    )


def find_new_rows(table: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the distinct ``candidates`` missing from ``table``, using null-safe equality.

    ``table`` must hold distinct rows. Only row hashes are shuffled to find its possible matches,
    and just those rows are then compared column by column.
    """
    columns = candidates.columns
    row_hash = xxhash64(*candidates.columns).alias("_hash")
    candidates = checkpoint(candidates)
    # Force a sort-merge join: Spark may mistake this narrow projection for a small table and broadcast it.
    existing_hashes = table.select(row_hash).hint("merge")
    matching_hashes = (
        candidates.select(row_hash).distinct().join(existing_hashes, "_hash", "semi")
    )
    possible_matches = Lookup(matching_hashes, ["_hash"]).filter_few(
        table.select(*columns, row_hash), "semi"
    )
    return candidates.subtract(possible_matches.drop("_hash"))
