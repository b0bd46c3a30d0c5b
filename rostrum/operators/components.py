"""Connected components of an undirected graph.

Applies randomised contraction until no edges remain (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Each new ranking removes a constant fraction of the nodes on
average, so even a long chain needs only a logarithmic number of steps.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from rostrum.functions.aggregates import has_multiple_values
from rostrum.functions.keys import fingerprint
from rostrum.operators.skew import Lookup
from rostrum.sources.checkpoints import checkpoint, checkpoint_and_measure


def build_edges_within_groups(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all ``id`` values that share the same ``keys``.

    Each member is connected only to its group's minimum id, so n members produce n - 1 edges.
    """
    memberships = members.select("id", fingerprint(keys).alias("group"))
    group_roots = (
        memberships.groupBy("group")
        .agg(F.min("id").alias("b"), has_multiple_values("id").alias("_has_several"))
        .filter("_has_several")
        .drop("_has_several")
    )
    with_roots = Lookup(group_roots, ["group"]).join(memberships)
    return _deduplicate_edges(with_roots.withColumnRenamed("id", "a"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct ``id`` with its ``component`` and that component's ``size``.

    Components are labelled by their minimum id. ``edges`` has two 64-bit id columns, ``a`` and
    ``b``. An id with no edges forms a singleton component.
    """
    labelled = Lookup(connected_components_from_edges(edges), ["id"]).join(
        nodes.select("id").distinct(), "left"
    )
    return labelled.select(
        "id",
        coalesce("component", "id").alias("component"),
        coalesce("size", lit(1)).alias("size"),
    )


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Like :func:`connected_components`, but only for ids that appear in ``edges``."""
    root_mappings = []
    edges = checkpoint(edges)
    while True:
        roots = Lookup(_choose_roots(edges, step=len(root_mappings)), ["id"])
        root_mappings.append(roots.rows)
        edges, stats = checkpoint_and_measure(
            _contract_edges(edges, roots), n_links=count("*")
        )
        if not stats["n_links"]:
            return _label_components(_undo_contraction(root_mappings))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    return normalized.filter(col("a") != col("b")).distinct()


def _choose_roots(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``id`` to a ``root``: the minimum-rank node reachable within any single batch.

    The root's rank is no greater than that of any of the node's neighbours. The first step ranks by
    id, which collapses each group onto its minimum id. Later steps use random ranks to break up
    chains.
    """

    # Nested so that it is serialized with the task and executors need not import this package.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The hash is a bijection on a single 64-bit value, so each rank identifies one id.
            ranks = np.column_stack([batch["a_rank"], batch["b_rank"]])
            _, first_idx, endpoints = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            ids = np.column_stack([batch["a"], batch["b"]]).ravel()[first_idx]
            endpoints = endpoints.reshape(-1, 2)
            parent = np.arange(len(ids))
            while len(endpoints):
                np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
                endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
            yield pa.record_batch([ids, ids[parent]], names=["id", "root"])

    def get_rank(column: str) -> Column:
        return xxhash64(lit(step), column) if step else col(column)

    ranked = edges.select(
        "a", "b", get_rank("a").alias("a_rank"), get_rank("b").alias("b_rank")
    )
    local_roots = ranked.mapInArrow(find_local_roots, "id bigint, root bigint")
    return local_roots.groupBy("id").agg(min_by("root", get_rank("root")).alias("root"))


def _contract_edges(edges: DataFrame, roots: Lookup) -> DataFrame:
    for endpoint in ("a", "b"):
        with_roots = roots.join(edges.withColumnRenamed(endpoint, "id"))
        edges = with_roots.drop("id").withColumnRenamed("root", endpoint)
    return _deduplicate_edges(edges)


def _undo_contraction(root_mappings: Sequence[DataFrame]) -> DataFrame:
    """Propagate the final ``root`` back to each original ``id``."""
    *earlier_mappings, labels = root_mappings
    for mapping in reversed(earlier_mappings):
        label_lookup = Lookup(labels.toDF("root", "label"), ["root"])
        labels = label_lookup.join(mapping, "left").select(
            "id", coalesce("label", "root").alias("root")
        )
    return checkpoint(labels)


def _label_components(labels: DataFrame) -> DataFrame:
    components = labels.groupBy("root").agg(
        F.min("id").alias("component"), count("*").alias("size")
    )
    return Lookup(components, ["root"]).join(labels).drop("root")
