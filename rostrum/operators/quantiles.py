"""Exact quantiles and ranks per group, without sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, lit, log1p, signum, when

from rostrum.functions.conditions import any_of
from rostrum.operators.aggregates import count_by
from rostrum.operators.filters import filter_not_null
from rostrum.operators.skew import null_safe_join
from rostrum.sources.checkpoints import checkpoint

# Values in the same log-scale bucket are within about 0.1% of each other.
_BUCKETS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` per group and, for each named quantile q, the value at rank ceil(q * n).

    Value counts are grouped into log-scale buckets. A cumulative count over each group's buckets
    identifies the ones that contain a target position, and only those are sorted.
    """
    value = col(column)
    counts = count_by(filter_not_null(df, column), [*keys, column], alias="_n")
    values = checkpoint(counts.withColumn("_band", _band(value)))
    positions = {
        name: greatest(ceil(col("_total") * quantile), lit(1))
        for name, quantile in quantiles.items()
    }

    target_buckets = _bucket_counts(values, keys).filter(
        any_of(map(_is_in_bucket, positions.values()))
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(column)
    ranked = null_safe_join(
        values, target_buckets, [*keys, "_band"], "inner"
    ).withColumn("_last_position", col("_before") + F.sum("_n").over(bucket_window))
    return ranked.groupBy(*keys).agg(
        F.max("_total").alias("n_values"),
        *[
            F.min(when(col("_last_position") >= position, value)).alias(name)
            for name, position in positions.items()
        ],
    )


def mean_ranks(
    df: DataFrame, keys: Sequence[str], column: str, weight: str
) -> DataFrame:
    """Return each distinct value's 1-based ``rank`` among its group's ``n_values``, averaging ties.

    ``weight`` names the frequency weight column. Each bucket of values is ranked separately.
    """
    counts = (
        filter_not_null(df, column)
        .groupBy(*keys, column)
        .agg(F.sum(weight).alias("_n"))
    )
    values = checkpoint(counts.withColumn("_band", _band(col(column))))
    cumulative_count = F.sum("_n").over(
        Window.partitionBy(*keys, "_band").orderBy(column)
    )
    rank = col("_before") + cumulative_count - (col("_n") - 1) / 2
    bucketed = null_safe_join(
        values, _bucket_counts(values, keys), [*keys, "_band"], "inner"
    )
    return bucketed.select(
        *keys, column, rank.alias("rank"), col("_total").alias("n_values")
    )


def _band(value: Column) -> Column:
    return signum(value) * floor(
        log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )


def _bucket_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the values in each bucket, in its preceding buckets and in its whole group."""
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("_in_band").over(group_window.orderBy("_band"))
    return (
        values.groupBy(*keys, "_band")
        .agg(F.sum("_n").alias("_in_band"))
        .withColumn("_before", cumulative_count - col("_in_band"))
        .withColumn("_total", F.sum("_in_band").over(group_window))
    )


def _is_in_bucket(position: Column) -> Column:
    return (position - col("_before")).between(1, col("_in_band"))
