"""Approximate distinct counts from fixed-size HyperLogLog sketches, without shuffling values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rostrum.functions.conditions import concat_matching_names
from rostrum.operators.filters import filter_not_null
from rostrum.operators.reshape import append_null_row

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent.
REGISTER_BITS = 14
# Merge sketches in two stages, so that no single task receives a sketch from every upstream task.
_TASKS_PER_MERGE_GROUP = 1_000


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact ``non_null`` count and the ``approx_distinct`` count per ``col_name``."""
    profiles = [
        struct(
            lit(name).alias("col_name"),
            count(name).alias("non_null"),
            hll_sketch_agg(name, REGISTER_BITS).alias("sketch"),
        )
        for name in df.columns
    ]
    return (
        _hash_with_merge_group(append_null_row(df), df.columns)
        .groupBy("_bundle")
        .agg(array(*profiles).alias("columns"))
        .select(inline("columns"))
        .groupBy("col_name")
        .agg(
            F.sum("non_null").alias("non_null"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
        .orderBy(array_position(lit(df.columns), col("col_name")))
    )


def approx_distinct_cube(
    df: DataFrame, keys: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Estimate the count of distinct non-null values in ``column`` for every subset of ``keys``.

    ``grain`` is the active grouping keys joined by underscores, or 'all'. Subtotals merge the
    finest-grained sketches, so no value is double counted and ``df`` is scanned and sketched once.
    """
    grain = concat_matching_names(
        {key: grouping(key) == 0 for key in keys}, separator="_"
    )
    return (
        _hash_with_merge_group(
            filter_not_null(df, column).select(*keys, column), [column]
        )
        .groupBy(*keys, "_bundle")
        .agg(hll_sketch_agg(column, REGISTER_BITS).alias("_sketch"))
        .cube(*keys)
        .agg(
            when(grain == "", "all").otherwise(grain).alias("grain"),
            hll_sketch_estimate(hll_union_agg("_sketch")).alias(alias),
        )
        .select("grain", *keys, alias)
    )


def _hash_with_merge_group(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash ``columns`` to support all types and empty strings; add the ``_bundle`` merge group."""
    hashes = {name: when(isnotnull(name), xxhash64(name)) for name in columns}
    merge_group = floor(spark_partition_id() / _TASKS_PER_MERGE_GROUP)
    return df.withColumns({**hashes, "_bundle": merge_group})
