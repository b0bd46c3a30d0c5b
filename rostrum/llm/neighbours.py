"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed by direction into one bucket per table, and the number of buckets grows with
the dataset. Queries are shuffled to the buckets they probe, where candidates are scored exactly on
the original vectors. Skewed buckets are split into blocks on both sides, and heavily duplicated
vectors are pruned to the few ids that can win a tie-break.

The tables are searched in passes, so only a few copies of the vectors are on disk at a time. Each
query's ``k``-th best score becomes its minimum score for the next pass.

The number of probes depends on the data, so it is tuned: ground truth for a bounded sample of the
queries is computed by brute force, and the probe count is increased until recall meets the target.
"""

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from rostrum.llm.cross_polytope import CrossPolytopeTables
from rostrum.llm.frames import Scratch, bounded_sample, store
from rostrum.operators.skew import Lookup

log = logging.getLogger(__name__)

ROWS_PER_BUCKET = 512
# Approximate limit on the rows per side (queries and vectors) that a task scores at once.
BLOCK_ROWS = 1_024

_MIN_BLOCK_ROWS = 128
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_VALUES_PER_BATCH = 1 << 21


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    n_tables: int = 8,
    tables_per_pass: int = 2,
    target_recall: float = 0.97,
    max_tuning_queries: int = 256,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; others are ignored. The score is the
    double-precision inner product, with ties broken by the smaller id. A query never matches its
    own id, and gets fewer than ``k`` rows only if there are too few vectors. The probe count is
    tuned to ``target_recall`` on at most ``max_tuning_queries`` queries, and the measured recall is
    logged. A higher ``tables_per_pass`` gives the same results in fewer jobs, but uses more scratch
    space.

    A row is skipped if its id or vector is null, or if the vector is empty, all zeros, or contains
    a null or non-finite component. Shorter vectors are zero-padded. Rows that share an id are
    deduplicated, keeping the highest score.
    """
    if min(k, n_tables, tables_per_pass) < 1:
        raise ValueError("k, n_tables and tables_per_pass must be at least 1")
    if not 0 < target_recall <= 1:
        raise ValueError("target_recall must be above 0 and at most 1")
    spark = vectors.sparkSession
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    size_aggs = count("*"), F.max(size("embedding"))
    (n_vectors, max_vector_dim), (n_queries, max_query_dim) = (
        side.agg(*size_aggs).first() for side in (vectors, queries)
    )
    results = empty_top_k = _top_k_per_query(
        spark.createDataFrame([], _SCORES_SCHEMA).limit(0), k
    )
    if not n_vectors or not n_queries:
        return results

    dimensions = max(max_vector_dim, max_query_dim)
    tables = CrossPolytopeTables(
        dimensions, n_vectors // ROWS_PER_BUCKET, n_tables, seed
    )
    # Cap blocks at twice the average bucket size so that skewed buckets don't overload tasks.
    block_rows = min(
        block_rows, max(2 * n_vectors // tables.n_buckets, _MIN_BLOCK_ROWS)
    )
    with Scratch(spark) as scratch:
        index = scratch.store(
            _with_buckets(prune_duplicate_vectors(vectors, k), tables, n_probes=1)
        )
        sample = bounded_sample(queries, max_tuning_queries, by=["vec_id"]).toArrow()
        n_probes = _tune_probes(index, sample, tables, k, target_recall)
        while True:
            probes = scratch.store(_with_buckets(queries, tables, n_probes))
            block_counts, top_k = _count_blocks(index, probes, block_rows), empty_top_k
            for table_ids in _plan_passes(n_tables, tables_per_pass):
                sides = (_with_min_score(probes, top_k, k), index)
                query_rows, vector_rows = (
                    _explode_buckets(side, table_ids, n_tables) for side in sides
                )
                scores = _score_buckets(
                    query_rows, vector_rows, block_counts, tables.width, k
                )
                materialise = store if table_ids.stop == n_tables else scratch.store
                top_k = materialise(
                    _top_k_per_query(scores.unionByName(top_k.drop("rank")), k)
                )
            completed_ids = top_k.filter(col("rank") == k).select("query_id")
            queries = queries.join(completed_ids.toDF("vec_id"), "vec_id", "anti")
            if n_probes >= tables.n_buckets or queries.isEmpty():
                return results.union(top_k)
            # Queries in sparse regions found too few candidates, so retry them with more probes.
            results = results.union(top_k.join(completed_ids, "query_id", "semi"))
            n_probes = min(8 * n_probes, tables.n_buckets)


def prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot be in any query's top ``k``, leaving results unchanged.

    Identical vectors tie, and the smaller id wins. Only their ``k + 1`` smallest ids can therefore
    be returned; the extra one is needed when another is the query's own id. Spark applies this
    group limit in each task before the shuffle, and shuffles only a hash of all other vectors.
    """
    hashed = vectors.select("vec_id", "embedding", xxhash64("embedding").alias("hash"))
    counts = hashed.groupBy("hash").count()
    hot_hashes = Lookup(counts.filter(col("count") > k + 1).drop("count"), ["hash"])
    id_rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    duplicates = hot_hashes.join(hashed, "semi").withColumn("place", id_rank)
    candidates = (
        duplicates.filter(col("place") <= k + 1)
        .select("vec_id", "embedding")
        .distinct()
    )
    return hot_hashes.join(hashed, "anti").drop("hash").union(candidates)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    df = df.select(col("vec_id").cast("bigint"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _with_buckets(
    df: DataFrame, tables: CrossPolytopeTables, n_probes: int
) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_rows(
            batches, _MAX_VALUES_PER_BATCH // (tables.width * max(n_probes, 16))
        ):
            buckets = tables.probe(
                _to_matrix(batch["embedding"], tables.width), n_probes
            )
            offsets = np.arange(0, buckets.size + 1, buckets[0].size)
            yield batch.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
            )

    schema = df.withColumn("buckets", lit(None).cast("array<bigint>")).schema
    return df.mapInArrow(add_buckets, schema)


def _tune_probes(
    index: DataFrame,
    sample: pa.Table,
    tables: CrossPolytopeTables,
    k: int,
    target_recall: float,
) -> int:
    """Return the number of probes per table needed to reach ``target_recall`` on the sample."""

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_rows(
            batches, _MAX_VALUES_PER_BATCH // max(len(sample), tables.width)
        ):
            yield from _score_block(sample, batch, tables.width, k).to_batches()

    ground_truth = _top_k_per_query(
        index.drop("buckets").mapInArrow(score_all, _SCORES_SCHEMA), k
    )
    # Small enough to broadcast: at most k rows per sampled query.
    neighbours = index.join(broadcast(ground_truth), "vec_id").dropDuplicates(
        ["query_id", "vec_id"]
    )
    neighbour_buckets = dict(
        neighbours.groupBy("query_id").agg(collect_list("buckets")).collect()
    )
    query_ids = sample["vec_id"].to_pylist()
    vectors = _to_matrix(sample["embedding"], tables.width)

    n_probes = 1
    while neighbour_buckets:
        probed = zip(query_ids, tables.probe(vectors, n_probes))
        hits = [
            np.isin(neighbour_buckets[query], buckets).any(axis=1)
            for query, buckets in probed
            if query in neighbour_buckets
        ]
        if (recall := np.concatenate(hits).mean()) >= target_recall:
            log.info(
                "recall %.3f with %d of %d buckets", recall, n_probes, tables.n_buckets
            )
            break
        n_probes = min(n_probes + 1 + n_probes // 4, tables.n_buckets)
    return n_probes


def _plan_passes(n_tables: int, per_pass: int) -> list[range]:
    return [
        range(start, min(start + per_pass, n_tables))
        for start in range(0, n_tables, per_pass)
    ]


def _explode_buckets(df: DataFrame, table_ids: range, n_tables: int) -> DataFrame:
    """Explode ``buckets`` into one row per ``bucket`` for the hash tables in ``table_ids``."""
    per_table = (size("buckets") / n_tables).cast("int")
    buckets = F.slice(
        "buckets", table_ids.start * per_table + 1, len(table_ids) * per_table
    )
    return df.withColumn("bucket", explode(buckets)).drop("buckets")


def _with_min_score(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add each query's minimum score as ``floor``: its ``k``-th best so far, or -inf if none."""
    min_scores = (
        top_k.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    return queries.join(min_scores, "vec_id", "left").fillna({"floor": -np.inf})


def _count_blocks(index: DataFrame, probes: DataFrame, block_rows: int) -> Lookup:
    """Count the ``query_blocks`` and ``vector_blocks`` to split each probed ``bucket`` into."""
    query_counts, vector_counts = (
        df.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(ceil(count("*") / block_rows).alias(f"{side}_blocks"))
        for side, df in {"query": probes, "vector": index}.items()
    )
    return Lookup(query_counts.join(vector_counts, "bucket"), ["bucket"])


def _score_buckets(
    queries: DataFrame, vectors: DataFrame, block_counts: Lookup, width: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` scores per block of its buckets, pruned by its ``floor``."""

    def group_by_block(df: DataFrame, side: str, other_side: str) -> GroupedData:
        block_id = pmod(xxhash64("vec_id"), f"{side}_blocks")
        other_block_ids = explode(sequence(lit(0), col(f"{other_side}_blocks") - 1))
        block_cols = block_id.alias(f"{side}_block"), other_block_ids.alias(
            f"{other_side}_block"
        )
        df = block_counts.join(df).select(*df.columns, *block_cols)
        return df.groupBy("bucket", "query_block", "vector_block")

    def score(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _score_block(
            query_block, vector_block, width, k, query_block["floor"].to_numpy()
        )

    pairs = group_by_block(queries, "query", "vector").cogroup(
        group_by_block(vectors, "vector", "query")
    )
    return pairs.applyInArrow(score, _SCORES_SCHEMA)


def _score_block(
    queries: pa.Table,
    vectors: pa.Table,
    width: int,
    k: int,
    min_score: np.ndarray | float = -np.inf,
) -> pa.Table:
    """Return each query's exact top ``k`` scores, excluding self-matches.

    Candidates that cannot reach ``min_score`` are skipped.
    """
    query_ids = queries["vec_id"].to_numpy()
    left = _to_matrix(queries["embedding"], width)
    vec_ids = vectors["vec_id"].to_numpy()
    right = _to_matrix(vectors["embedding"], width)
    is_not_self = query_ids[:, None] != vec_ids
    # Duplicate ids must not count towards the top-k limit.
    limit = k + len(vec_ids) - len(np.unique(vec_ids))
    # Rounding in a matrix product varies by position, so use it only to select candidates.
    approx_scores = np.where(is_not_self, left @ right.T, -np.inf)
    magnitude = np.abs(left).sum(axis=1) * np.abs(right).max(initial=0)
    error_bound = 4 * width * np.finfo(float).eps * magnitude
    if len(vec_ids) > limit:
        min_score = np.maximum(
            min_score, np.partition(approx_scores, -limit, axis=1)[:, -limit]
        )
    query_idx, vector_idx = np.nonzero(
        is_not_self & ~(approx_scores < (min_score - error_bound)[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_axis, vector_axis in zip(left.T.copy(), right.T.copy()):
        scores += query_axis[query_idx] * vector_axis[vector_idx]

    order = np.lexsort([vec_ids[vector_idx], -scores, query_idx])
    top_idx = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < limit]
    columns = [
        query_ids[query_idx[top_idx]],
        vec_ids[vector_idx[top_idx]],
        scores[top_idx],
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    distinct = scores.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return distinct.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _split_batches_by_rows(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    n_rows = max(n_rows, 1)
    for batch in batches:
        for offset in range(0, len(batch), n_rows):
            yield batch.slice(offset, n_rows)
