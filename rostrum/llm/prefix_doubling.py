"""Rank suffixes by distributed prefix doubling, discarding those that have become unique.

Based on Manber and Myers, "Suffix arrays", 1993, and Dementiev, Kärkkäinen, Mehnert and Sanders,
"Better external memory suffix array construction", 2008.

Each suffix is a row with its document key, ``start`` offset and ``rank``. Two suffixes share a rank
if and only if their first ``length`` bytes are equal. That prefix also determines ``hop``, the
offset to a successor suffix that starts within the prefix or immediately after it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
)

from rostrum.llm.frames import Scratch, disable_batch_byte_limit

DOCUMENT_COLUMNS = ["doc_key", "variant"]
POSITION_COLUMNS = [*DOCUMENT_COLUMNS, "start"]
RANK_PAIR_COLUMNS = ["first_rank", "second_rank"]

_RANKS_PER_TASK = 1 << 36


def pair_with_successors(ranked_df: DataFrame, threshold: int) -> DataFrame:
    """Pair each rank covering fewer than ``threshold`` bytes with the rank ``hop`` bytes ahead.

    The pair covers a prefix about twice as long. A suffix whose successor has been discarded is
    also unique and is dropped.
    """
    sorted_df = ranked_df.repartition(*DOCUMENT_COLUMNS).sortWithinPartitions(
        *POSITION_COLUMNS
    )
    schema = (
        ranked_df.withColumns(dict.fromkeys(RANK_PAIR_COLUMNS, col("rank")))
        .drop("rank")
        .schema
    )
    return sorted_df.mapInArrow(partial(_build_rank_pairs, threshold), schema)


def rerank(pairs_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Sort suffixes by rank pair, assign equal pairs the same new ``rank``, and drop unique ones.

    The position is part of the range partitioning key, so a skewed pair spreads over many
    partitions. Runs that span partitions are merged afterwards using each partition's first and
    last rows.
    """
    sorted_df = pairs_df.repartitionByRange(
        *RANK_PAIR_COLUMNS, *POSITION_COLUMNS
    ).sortWithinPartitions(*RANK_PAIR_COLUMNS)
    edge_pair = lit(None).cast("struct<first_rank: bigint, second_rank: bigint>")
    new_columns = {
        "rank": lit(0).cast("bigint"),
        "is_tied": lit(True),
        "edge_pair": edge_pair,
    }
    schema = pairs_df.withColumns(new_columns).drop(*RANK_PAIR_COLUMNS).schema
    with disable_batch_byte_limit(pairs_df.sparkSession):
        ranked_df = scratch.store(sorted_df.mapInArrow(_rank_runs, schema))

    # Each sorted partition contributes at most two boundary rows.
    boundary_groups = ranked_df.filter("edge_pair IS NOT NULL").groupBy("edge_pair")
    runs_df = boundary_groups.agg(
        collect_set("rank").alias("ranks"), F.min("rank").alias("shared")
    )
    rank_map_df = runs_df.filter(size("ranks") > 1).select(
        explode("ranks").alias("rank"), "shared"
    )
    rank_map_df = broadcast(scratch.store(rank_map_df))
    tied_df = ranked_df.join(rank_map_df, "rank", "left").filter(
        "is_tied OR shared IS NOT NULL"
    )
    tied_df = tied_df.withColumn("rank", coalesce("shared", "rank"))
    return tied_df.drop("shared", "is_tied", "edge_pair")


def _build_rank_pairs(
    threshold: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    carryover = None
    for batch in filter(len, batches):
        rows = pa.concat_batches([carryover, batch]) if carryover else batch
        cols = {name: rows[name].to_numpy() for name in rows.column_names}
        is_new_doc = np.any(
            [cols[name][1:] != cols[name][:-1] for name in DOCUMENT_COLUMNS], axis=0
        )
        positions = (np.append(0, np.cumsum(is_new_doc)) << 32) + cols["start"]
        carryover = rows.filter(positions + cols["hop"] > positions[-1])

        successor_idx = positions[:-1].searchsorted(positions + cols["hop"])
        has_successor = (positions[successor_idx] == positions + cols["hop"]) & (
            successor_idx >= len(rows) - len(batch)
        )
        rank = cols.pop("rank")
        pair_cols = {
            "length": cols["hop"] + cols["length"][successor_idx],
            "hop": cols["hop"] + cols["hop"][successor_idx],
            "first_rank": rank,
            "second_rank": rank[successor_idx],
        }
        below_threshold = cols["length"] < threshold
        yield pa.record_batch(cols | pair_cols).filter(has_successor & below_threshold)


def _rank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank a sorted partition, keeping the pair of its first and last rows in ``edge_pair``."""
    rank = TaskContext.get().partitionId() * _RANKS_PER_TASK
    prev_batch = None
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        first, second = (batch[name].to_numpy() for name in RANK_PAIR_COLUMNS)
        same_pair = (first[1:] == first[:-1]) & (second[1:] == second[:-1])
        ties = np.concatenate(
            [
                [_run_spans_batches(prev_batch, batch)],
                same_pair,
                [_run_spans_batches(batch, next_batch)],
            ]
        )
        ranks = rank + np.cumsum(~ties[:-1])
        is_boundary = np.zeros(len(batch), bool)
        is_boundary[0] = prev_batch is None
        is_boundary[-1] |= next_batch is None
        edge_pair = pa.StructArray.from_arrays(
            [first, second], RANK_PAIR_COLUMNS, mask=pa.array(~is_boundary)
        )
        is_tied = ties[:-1] | ties[1:]
        ranked = batch.drop_columns(RANK_PAIR_COLUMNS).append_column(
            "rank", pa.array(ranks)
        )
        ranked = ranked.append_column("is_tied", pa.array(is_tied))
        yield ranked.append_column("edge_pair", edge_pair).filter(is_tied | is_boundary)
        rank, prev_batch = ranks[-1], batch


def _run_spans_batches(
    left: pa.RecordBatch | None, right: pa.RecordBatch | None
) -> bool:
    return bool(left and right) and all(
        left[name][-1] == right[name][0] for name in RANK_PAIR_COLUMNS
    )
