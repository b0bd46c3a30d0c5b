"""Pack encoded documents into training sequences with little padding.

Each document is split into full windows and a shorter remainder. Only the histogram of piece
lengths is collected to the driver, where :mod:`rostrum.llm.packing_plan` turns it into slots. Each
piece is then matched to a slot by its index among the pieces of the same length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    from_json,
    get,
    inline_outer,
    lit,
    row_number,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from rostrum.llm.bpe import ID_BYTES, count_ids
from rostrum.llm.frames import (
    evaluate_once,
    get_shuffle_partitions,
    store,
    deterministic_uniform,
)
from rostrum.llm.packing_plan import Slot, plan_slots

# Shards are hash-partitioned across tasks, so several per task are needed to balance the load.
_SHARDS_PER_TASK = 8
# Shard offsets are broadcast: at most this many, plus one per length.
_MAX_SHARDS = 1 << 19


def pack(
    encoded: DataFrame,
    window: int,
    end_id: int,
    depth: int = 3,
    max_padding: float = 0.01,
) -> DataFrame:
    """Pack each document's ``ids``, followed by ``end_id``, into sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` (consecutive from 0) and ``offset`` in that sequence. The padding
    fraction is at most ``max_padding`` for every sequence but the last; remainders that cannot be
    packed that tightly are split again. The result is independent of the input partitioning.

    ``depth`` is the maximum number of pieces per combination in the solver. There are about
    ``window ** (depth - 1)`` combinations, so use 2 for windows of several thousand tokens.

    A document with null or empty ids becomes just ``end_id``. Duplicate rows and rows with a null
    ``doc_id`` are packed normally, empty input yields no pieces, and other columns are ignored.
    """
    if window < 1 or depth < 1:
        raise ValueError("window and depth must be at least 1")
    spark = encoded.sparkSession
    pieces = store(_split_into_windows(encoded, window, end_id))
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count

    plan = np.array(plan_slots(histogram, depth, max_padding), np.int64)
    slots = spark.createDataFrame(
        pa.table(list(plan.reshape(-1, 5).T), names=Slot._fields)
    )
    index_in_slot = col("number") - col("first")
    placed = (
        _number_within_length(pieces, histogram)
        .join(broadcast(slots), "length")
        .filter(index_in_slot.between(0, col("count") - 1))
        .withColumn("position", col("position") + index_in_slot * col("stride"))
    )
    return _split_at_sequence_boundaries(placed, window)


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into training rows: ``sequence_id``, ``ids`` and ``piece_lengths``.

    A sequence is padded to ``window`` tokens, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    n_tokens = col("used")
    n_bytes = when(bit_count(n_tokens) == 1, n_tokens).otherwise(window) * ID_BYTES
    ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        rpad(ids, n_bytes.cast("int"), _token_id_literal(pad_id)).alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _split_into_windows(encoded: DataFrame, window: int, end_id: int) -> DataFrame:
    terminated_ids = concat(coalesce("ids", lit(b"")), _token_id_literal(end_id))
    documents = encoded.select("doc_id", terminated_ids.alias("whole"))
    doc_tokens = count_ids("whole")
    starts = sequence(lit(0), doc_tokens - 1, lit(window))

    def split_ids(ids: Column) -> Column:
        return transform(
            starts, lambda start: struct(start, _slice_ids(ids, start, lit(window)))
        )

    windows = evaluate_once("whole", split_ids)
    pieces = documents.select(
        "doc_id", doc_tokens.alias("doc_tokens"), windows.alias("windows")
    )
    pieces = pieces.select(
        "doc_id", "doc_tokens", inline_outer("windows").alias("start", "ids")
    )
    return pieces.withColumn("length", count_ids("ids"))


def _number_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based row ``number`` within each length, in deterministic pseudorandom order.

    Frequent lengths are split into shards along that order, which are numbered in parallel.
    """
    target_shards = min(
        _SHARDS_PER_TASK * get_shuffle_partitions(pieces.sparkSession), _MAX_SHARDS
    )
    per_shard = histogram.sum() // target_shards + 1
    n_shards = from_json(
        lit(str((histogram // per_shard + 1).tolist())), "array<bigint>"
    )
    sharded = pieces.withColumn(
        "draw", deterministic_uniform("doc_id", "start")
    ).withColumn("shard", floor(col("draw") * get(n_shards, col("length").cast("int"))))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shards = sharded.groupBy("length", "shard").count()
    shards = shards.select(
        "length", "shard", (running_count - col("count")).alias("earlier")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "draw", "doc_id", "start", "ids"
    )
    numbered = sharded.withColumn("number", row_number().over(shard_window) - 1)
    return numbered.join(broadcast(shards), ["length", "shard"]).withColumn(
        "number", col("earlier") + col("number")
    )


def _split_at_sequence_boundaries(placed: DataFrame, window: int) -> DataFrame:
    """Map global token positions to sequences, splitting any piece that crosses a boundary."""
    position = col("position")
    length = col("length")
    capacity = window - position % window
    one_slice = array(_slice_struct(lit(0), length))
    two_slices = array(
        _slice_struct(lit(0), capacity), _slice_struct(capacity, length - capacity)
    )
    slices = placed.select(
        "*", inline_outer(when(length <= capacity, one_slice).otherwise(two_slices))
    )
    slice_start = col("skipped")
    return slices.select(
        "doc_id",
        (col("start") + slice_start).alias("start"),
        col("taken").alias("length"),
        _slice_ids("ids", slice_start, col("taken")).alias("ids"),
        "doc_tokens",
        expr(f"(position + skipped) DIV {window}").alias("sequence_id"),
        ((position + slice_start) % window).alias("offset"),
    )


def _slice_struct(start: Column, length: Column) -> Column:
    return struct(start.cast("bigint").alias("skipped"), length.alias("taken"))


def _slice_ids(ids: Column | str, start: Column, length: Column) -> Column:
    return substring(
        ids, (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )


def _token_id_literal(token_id: int) -> Column:
    return lit(token_id.to_bytes(ID_BYTES, "little"))
