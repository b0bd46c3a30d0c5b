"""Pearson and exact Spearman correlation per group, computed from counts of distinct pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, sqrt, try_divide

from rostrum.functions.numbers import clamp
from rostrum.operators.quantiles import mean_ranks
from rostrum.operators.skew import Lookup
from rostrum.sources.checkpoints import checkpoint


def correlations(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the correlation of ``a`` and ``b`` per group, weighted by the pair count ``n``.

    Returns the total ``n``, ``pearson`` and ``spearman`` for each group. Ties receive their mean
    rank. Both coefficients are null if either column is constant within the group.
    """
    pairs = checkpoint(pairs.groupBy(*keys, "a", "b").agg(F.sum("n").alias("n")))
    side_keys = [*keys, "side"]
    unpivoted = pairs.unpivot([*keys, "n"], ["a", "b"], "side", "value")
    ranked = checkpoint(mean_ranks(unpivoted, side_keys, "value", "n"))

    # Centre on the median and scale by the range to avoid overflow and catastrophic cancellation.
    half_value = col("value") / 2
    centred_rank = col("rank") - (col("n_values") + 1) / 2
    scales = ranked.groupBy(*side_keys).agg(
        min_by(half_value, F.abs(centred_rank)).alias("centre"),
        (F.max(half_value) - F.min(half_value)).alias("unit"),
    )
    scaled = try_divide(half_value - col("centre"), "unit").alias("scaled")
    scores = (
        Lookup(scales, side_keys)
        .join(ranked)
        .select(*side_keys, "value", scaled, centred_rank)
    )
    scores = Lookup(
        scores.toDF(*side_keys, "value", "scaled", "rank"), [*side_keys, "value"]
    )

    for side in ("a", "b"):
        scored = scores.join(pairs.withColumns({"side": lit(side), "value": col(side)}))
        pairs = scored.withColumnsRenamed(
            {"scaled": f"{side}_scaled", "rank": f"{side}_rank"}
        )
    return pairs.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        _weighted_correlation(col("a_scaled"), col("b_scaled")).alias("pearson"),
        _weighted_correlation(col("a_rank"), col("b_rank")).alias("spearman"),
    )


def _weighted_correlation(a: Column, b: Column) -> Column:
    weight = col("n")

    def co_moment(x: Column, y: Column) -> Column:
        return F.sum(weight * x * y) - F.sum(weight * x) * F.sum(weight * y) / F.sum(
            weight
        )

    return clamp(
        try_divide(co_moment(a, b), sqrt(co_moment(a, a) * co_moment(b, b))), -1, 1
    )
