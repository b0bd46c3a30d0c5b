"""Stateful streaming transformations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires update mode.

    No watermark is used, because duplicates must be detected however late they arrive. A streaming
    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    collapses them before the shuffle. A row is new if it has appeared in only one batch. Batches
    are identified by their start timestamp, which Spark records and reuses on replay.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(is_new.alias("_is_new"))
    return flagged.filter("_is_new").drop("_is_new")
