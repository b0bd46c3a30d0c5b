"""Exactly-once streaming sinks for stored tables.

The batch ID is committed with each write, so a micro-batch that Spark replays after a restart is
detected and skipped. The query's checkpoint (progress and state) is stored in the table directory.

Each function starts or resumes a query that processes all available data and then stops. If
``every`` is set to a trigger interval such as '1 minute', the query keeps polling for new data.
"""

import posixpath
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rostrum.operators.aggregates import conditional_counts
from rostrum.operators.changes import apply_changes
from rostrum.sources.checkpoints import checkpoint
from rostrum.sources.warehouse import Table

# State grows with every distinct key, so keep it on disk in RocksDB unless configured otherwise.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


def append_rows(
    stream: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Append a stream's rows to ``table``."""
    table.schema = stream.schema
    return _start_query(stream, table, table.append, every)


def maintain_running_counts(
    stream: DataFrame,
    table: Table,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    every: str | None = None,
) -> StreamingQuery:
    """Maintain per-key running counts in ``table`` of the rows matching each named condition."""

    def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = conditional_counts(batch_df, keys, conditions)
        if table.exists():
            sums = [F.sum(name).alias(name) for name in conditions]
            counts = counts.unionByName(table.read()).groupBy(*keys).agg(*sums)
        table.replace(counts, batch_id)

    table.schema = conditional_counts(stream, keys, conditions).schema
    return _start_query(stream, table, merge_counts, every)


def upsert_rows(
    changes: DataFrame,
    table: Table,
    keys: Sequence[str],
    bucket_key: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert ``changes`` into ``table`` by key, deleting the keys flagged with ``is_delete``.

    Each micro-batch must contain at most one change per key. The table is bucketed by
    ``bucket_key``, which must be one of ``keys``, and only the affected buckets are rewritten.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        merge = partial(
            apply_changes, changes=batch_df, keys=keys, is_delete=col("is_delete")
        )
        table.rewrite_buckets(batch_df.select(bucket_key), merge, batch_id)

    table.schema = changes.drop("is_delete").schema
    return _start_query(changes, table, upsert_batch, every)


def _start_query(
    stream: DataFrame,
    table: Table,
    write: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still be executed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_idempotently)
        .option("checkpointLocation", posixpath.join(table.path, "stream"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings that the session has not already set.

    A query copies the session configuration at startup, so it is safe to restore right afterwards.
    """
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
