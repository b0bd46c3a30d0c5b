"""Deterministic sampling with exact sample sizes."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from rostrum.operators.aggregates import count_by
from rostrum.operators.filters import filter_in
from rostrum.operators.ordering import top_k_per_group


def stratified_sample(
    df: DataFrame, column: str, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` rows (all, if fewer) for each value of ``column`` in ``strata``.

    ``df`` must have no duplicates. Rows are scored by a hash of their content and the lowest scores
    are selected, so the sample is independent of row order and partitioning. Adds ``n_eligible``,
    the row count of the stratum.
    """
    eligible = filter_in(df, column, strata)
    # Safe to broadcast: one row per requested stratum, regardless of table size.
    counts = broadcast(count_by(eligible, [column], alias="n_eligible"))
    score = xxhash64(lit(seed), *df.columns) / 2.0**64 + 0.5
    # Shuffle and rank only an oversampled subset. The probability of too few rows is below 1e-20.
    oversample_size = size + 10 * math.sqrt(size) + 100
    candidates = eligible.join(counts, column).filter(
        score * col("n_eligible") <= oversample_size
    )
    sampled = top_k_per_group(candidates, [column], [score, *df.columns], size)
    return sampled.select(*df.columns, "n_eligible")
