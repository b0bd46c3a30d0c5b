"""Near-duplicate detection with SimHash fingerprints and sharded BK-trees.

Identical fingerprints are deduplicated first. Fingerprints within a small Hamming distance agree on
some blocks of bits, so each is assigned to one shard per combination of blocks and only needs to
search those shards. A large cluster of near-duplicates produces oversized shards, which are
resharded on the bits that vary among their members. Each shard holds one or a few BK-trees. The
trees are broadcast to their probes if their measured size allows it, and shuffle-joined otherwise.

Each search result is reduced to a spanning forest within its task, so a cluster's full set of pairs
is never materialized. Connected components are then computed from the resulting edges.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    equal_null,
    explode,
    getbit,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from rostrum.llm import bk_tree
from rostrum.llm.frames import store, text_bytes
from rostrum.operators.components import connected_components_from_edges
from rostrum.operators.reshape import union_all
from rostrum.operators.skew import Lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# A shard with more fingerprints than this is split into trees of about this size.
TREE_SIZE = 512

# Up to this many trees, searching them all is cheaper than resharding their members.
_TREES_PER_SHARD = 16
_MAX_SHINGLES_PER_BATCH = (1 << 16) - 1
# Composite row key that distinguishes rows with null or duplicate ids.
_ROW_KEY = ["doc_id", "variant"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    (seed 42) of over half the shingles, counting duplicates. A text with too few words is a single
    shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[islice(words, n, None) for n in range(width)]))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(42))
    bit_counts = np.zeros(64, np.int64)
    while chunk := b"".join(islice(hashes, _MAX_SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority = 2 * bit_counts > len(words) - width + 1
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null text is treated as empty;
    texts with no words have fingerprint zero and are matched like any other. Duplicate rows are all
    returned. ``component_id`` is null only if every id in the component is null. Other columns are
    ignored.
    """
    components_df = _assign_components(
        documents, shingle_words, max_distance, tree_size
    )
    return components_df.select(
        "doc_id", "fingerprint", col("leader_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each component from :func:`find_near_duplicates`.

    If that row has exact duplicates, one copy is kept. All columns pass through unchanged.
    """
    components_df = _assign_components(
        documents, shingle_words, max_distance, tree_size
    )
    is_leader = equal_null("doc_id", "leader_id") & (
        col("variant") == col("leader_variant")
    )
    key_stats_df = components_df.groupBy(*_ROW_KEY).agg(
        F.max(is_leader).alias("leads"), F.count("*").alias("n")
    )
    # Look up only dropped rows and duplicated leaders, so the texts need not be shuffled.
    duplicate_lookup = Lookup(
        key_stats_df.filter("NOT leads OR n > 1").drop("n"),
        _ROW_KEY,
        n_repeated=count_if("leads"),
    )
    keyed_df = documents.select(*_row_key_columns(), struct("*").alias("document"))
    deduped_df = duplicate_lookup.join(keyed_df, "anti").select("document")
    if duplicate_lookup.totals["n_repeated"]:
        leaders_df = (
            duplicate_lookup.join(keyed_df).filter("leads").dropDuplicates(_ROW_KEY)
        )
        deduped_df = deduped_df.union(leaders_df.select("document"))
    return deduped_df.select("document.*")


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively link fingerprints within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    n_distinct = distinct_df.count()
    masks = block_masks(max_distance, n_keys=n_distinct / tree_size)
    n_shards = 2 * n_distinct * len(masks) // tree_size + 1
    shards = [
        pmod(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)), lit(n_shards))
        for mask in masks
    ]
    sharded_df = distinct_df.withColumn(
        "shard", explode(array_distinct(array(*shards)))
    )
    members_df = (
        split_oversized_shards(sharded_df, max_distance, tree_size)
        .withColumn("number", pmod(xxhash64("fingerprint"), "n_trees"))
        .groupBy("shard", "n_trees", "number")
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
    )
    trees_df = members_df.withColumn(
        "tree", arrow_udf(_build_trees, "binary")("members")
    )
    tree_lookup = Lookup(trees_df.drop("members"), ["shard", "number"])

    # Distance is symmetric, so a tree's members only probe that tree and later ones in the shard.
    probes_df = tree_lookup.rows.select(
        "shard",
        explode(sequence("number", col("n_trees") - 1)).alias("number"),
        col("tree").alias("probes"),
    )
    searches_df = tree_lookup.join(probes_df).select("tree", "probes")
    return searches_df.mapInArrow(
        partial(_search_trees, max_distance), "a bigint, b bigint"
    )


def split_oversized_shards(
    sharded_df: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Reassign each ``fingerprint`` in an oversized ``shard`` to smaller ones and add ``n_trees``.

    Fingerprints within ``max_distance`` that shared a shard still share one. If splitting would not
    reduce a shard's search cost, it is left intact with as many trees as it needs.
    """

    def choose_masks(bit_frequencies: pa.Array) -> pa.Array:
        masks = [
            _build_selective_masks(freqs.values.to_numpy(), max_distance)
            for freqs in bit_frequencies
        ]
        return pa.array(masks, pa.list_(pa.int64()))

    is_oversized = col("n_trees") > _TREES_PER_SHARD
    finalized_dfs = []
    while True:
        sizes_df = sharded_df.groupBy("shard").agg(
            ceil(F.count("*") / tree_size).alias("n_trees")
        )
        size_lookup = Lookup(
            sizes_df.filter("n_trees > 1"), ["shard"], n_crowded=count_if(is_oversized)
        )
        sharded_df = size_lookup.join(sharded_df, "left").fillna({"n_trees": 1})
        if not size_lookup.totals["n_crowded"]:
            return union_all([*finalized_dfs, sharded_df])

        bit_frequencies = array(
            *[avg(getbit("fingerprint", lit(bit))) for bit in range(64)]
        )
        oversized_df = (
            sharded_df.filter(is_oversized)
            .groupBy("shard")
            .agg(bit_frequencies.alias("shares"))
        )
        masks = arrow_udf(choose_masks, "array<bigint>")("shares").alias("masks")
        sharded_df = Lookup(oversized_df.select("shard", masks), ["shard"]).join(
            sharded_df, "left"
        )
        finalized_dfs.append(sharded_df.filter("masks IS NULL").drop("masks"))

        block_hash = xxhash64("shard", col("fingerprint").bitwiseAND(col("mask")))
        subshard = xxhash64(
            "shard", "mask", pmod(block_hash, 2 * col("n_trees"))
        ).alias("shard")
        sharded_df = store(
            sharded_df.withColumn("mask", explode("masks")).select(
                "fingerprint", subshard
            )
        )


def block_masks(max_distance: int, n_keys: float) -> list[int]:
    """Return signed masks such that fingerprints within ``max_distance`` agree under at least one.

    Uses the fewest blocks of bits that allow ``n_keys`` distinct masked values.
    """
    for n_blocks in count(max_distance + 1):
        n_matching = n_blocks - max_distance
        if 64 * n_matching / n_blocks >= math.log2(max(n_keys, 1)):
            break
    blocks = [sum(1 << bit for bit in range(n, 64, n_blocks)) for n in range(n_blocks)]
    masks = [sum(subset) for subset in combinations(blocks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_selective_masks(
    bit_frequencies: np.ndarray, max_distance: int
) -> list[int] | None:
    """Build masks that spread high-variance bits evenly, given the fraction of ones in each bit.

    Returns None if, estimated from those fractions, the masks would not halve the candidate pairs.
    """
    match_probs = bit_frequencies**2 + (1 - bit_frequencies) ** 2
    bits_by_variance = np.argsort(match_probs, kind="stable").tolist()
    blocks = [bits_by_variance[n :: max_distance + 1] for n in range(max_distance + 1)]
    if sum(match_probs[block].prod() for block in blocks) > 0.5:
        return None
    masks = [sum(1 << bit for bit in block) for block in blocks]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _row_key_columns() -> list[Column]:
    return [col("doc_id").cast("bigint"), xxhash64(text_bytes()).alias("variant")]


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, tree_size: int
) -> DataFrame:
    """Return each row's key and ``fingerprint``, plus the key of its component's leader row."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.select(_ROW_KEY).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts_df = documents.select(*_row_key_columns(), text_bytes().alias("text"))
    schema = "doc_id bigint, variant bigint, fingerprint bigint"
    fingerprints_df = store(texts_df.mapInArrow(add_fingerprints, schema))
    distinct_df = store(fingerprints_df.select("fingerprint").distinct())
    edges_df = link_fingerprints(distinct_df, max_distance, tree_size)
    components_df = connected_components_from_edges(edges_df).filter("id != component")
    component_lookup = Lookup(
        components_df.select(col("id").alias("fingerprint"), "component"),
        ["fingerprint"],
    )
    fingerprints_df = component_lookup.join(fingerprints_df, "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )

    first_row = F.min(struct(isnull("doc_id"), *_ROW_KEY))
    groups_df = fingerprints_df.groupBy("component").agg(
        first_row.alias("first"), F.count("*").alias("size")
    )
    leaders_df = groups_df.filter("size > 1").select(
        "component",
        col("first.doc_id").alias("leader_id"),
        col("first.variant").alias("leader_variant"),
    )
    joined_df = Lookup(leaders_df, ["component"]).join(fingerprints_df, "left")
    return joined_df.withColumns(
        {
            "leader_id": coalesce("leader_id", "doc_id"),
            "leader_variant": coalesce("leader_variant", "variant"),
        }
    )


def _build_trees(members: pa.Array) -> pa.Array:
    trees = (
        bk_tree.build(group.values.to_numpy().view(np.uint64)) for group in members
    )
    return pa.array([tree.tobytes() for tree in trees], pa.binary())


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        edges = []
        for pair in zip(batch["tree"], batch["probes"]):
            tree, probes = (np.frombuffer(blob.as_py(), bk_tree.NODE) for blob in pair)
            edges.append(
                _find_spanning_edges(tree, probes["fingerprint"].copy(), radius)
            )
        yield pa.record_batch(
            list(np.concatenate(edges, axis=1).view(np.int64)), ["a", "b"]
        )


def _find_spanning_edges(
    tree: np.ndarray, probes: np.ndarray, radius: int
) -> np.ndarray:
    """Reduce the matches of ``probes`` to a spanning forest (at most one edge per fingerprint)."""
    fingerprints, inverse = np.unique(
        np.append(probes, tree["fingerprint"]), return_inverse=True
    )
    root = np.arange(len(fingerprints))
    for probe, node in bk_tree.search(tree, probes, radius):
        a = root[inverse[probe]]
        b = root[inverse[len(probes) + node]]
        while (a != b).any():
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
            a, b = root[a], root[b]
    edges = np.stack([fingerprints, fingerprints[root]])
    return edges[:, edges[0] != edges[1]]
