"""Imputation of missing weights.

A global linear regression of weight on height is fitted over all entries. For each sport and sex,
a ridge regression on height and age is then fitted to the residuals. This correction can only
lower the training error, and rare or unseen sports fall back to the global model.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    isnotnull,
    isnull,
    lit,
    regr_slope,
    sqrt,
    when,
    zeroifnull,
)

from rostrum.functions.aggregates import has_multiple_values
from rostrum.functions.numbers import clamp
from rostrum.operators.skew import Lookup
from rostrum.plans.entries import (
    ENTRY_KEY,
    MEASURES,
    PLAUSIBLE,
    is_plausible,
    deduplicate_entries,
)
from rostrum.sources.checkpoints import checkpoint_and_measure

_PEER_GROUP_KEYS = ("sex", "sport")
# Shrink each group's offset as if it had this many extra entries with zero residual.
_PRIOR_ENTRIES = 2
# The ridge penalty on a group's slopes, in squared centimetres and squared years.
_SLOPE_PENALTY = 1_000.0


class FitMetrics(NamedTuple):
    """Training set size, training error and number of imputed weights."""

    n_training: int
    rmse: float | None
    n_filled: int


def impute_weights(entries: DataFrame) -> DataFrame:
    """Return distinct entries with ``predicted_weight`` and ``filled_weight`` (actual or imputed).

    Predictions are null only if no entry has a plausible height and weight to train on.
    """
    height, weight = (when(_is_training(), col(name)) for name in ("height", "weight"))
    df, global_stats = checkpoint_and_measure(
        deduplicate_entries(entries, *ENTRY_KEY, *_PEER_GROUP_KEYS, *MEASURES),
        age=avg(_if_plausible("age")),
        height=avg(height),
        weight=avg(weight),
        slope=when(has_multiple_values(height), regr_slope(weight, height)).otherwise(
            0.0
        ),
    )
    mean = {name: lit(global_stats[name]).cast("double") for name in MEASURES}
    centred_height = _if_plausible("height") - mean["height"]
    centred_age = zeroifnull(_if_plausible("age") - mean["age"])
    residual = col("weight") - mean["weight"] - global_stats["slope"] * centred_height
    corrections = _fit_corrections(
        df.filter(_is_training()), residual, centred_height, centred_age
    )

    filled_centred_height = coalesce(centred_height, col("peers_taller"), lit(0.0))
    correction = (
        col("offset")
        + col("per_cm") * (filled_centred_height - col("peers_taller"))
        + col("per_year") * (centred_age - col("peers_older"))
    )
    prediction = (
        mean["weight"]
        + global_stats["slope"] * filled_centred_height
        + zeroifnull(correction)
    )
    return (
        Lookup(corrections, _PEER_GROUP_KEYS)
        .join(df, "left")
        .select(*df.columns, prediction.alias("predicted_weight"))
        .withColumn(
            "predicted_weight", clamp(col("predicted_weight"), *PLAUSIBLE["weight"])
        )
        .withColumn("filled_weight", coalesce("weight", "predicted_weight"))
    )


def evaluate_imputation(imputed: DataFrame) -> FitMetrics:
    """Compute fit metrics for the output of :func:`impute_weights`."""
    error = when(_is_training(), col("predicted_weight") - col("weight"))
    was_filled = isnull("weight") & isnotnull("filled_weight")
    metrics = imputed.agg(count(error), sqrt(avg(error**2)), count_if(was_filled))
    return FitMetrics(*metrics.first())


def _fit_corrections(
    training_df: DataFrame, target: Column, centred_height: Column, centred_age: Column
) -> DataFrame:
    """Fit a per-group ridge regression of ``target`` on height and age, using Cramer's rule."""
    n = count("*")

    def comoment(left: Column, right: Column) -> Column:
        return n * covar_pop(left, right)

    height_sum_sq = comoment(centred_height, centred_height) + _SLOPE_PENALTY
    age_sum_sq = comoment(centred_age, centred_age) + _SLOPE_PENALTY
    cross_term = comoment(centred_height, centred_age)
    height_rhs = comoment(target, centred_height)
    age_rhs = comoment(target, centred_age)
    determinant = height_sum_sq * age_sum_sq - cross_term**2
    return training_df.groupBy(*_PEER_GROUP_KEYS).agg(
        avg(centred_height).alias("peers_taller"),
        avg(centred_age).alias("peers_older"),
        (F.sum(target) / (n + _PRIOR_ENTRIES)).alias("offset"),
        ((height_rhs * age_sum_sq - age_rhs * cross_term) / determinant).alias(
            "per_cm"
        ),
        ((age_rhs * height_sum_sq - height_rhs * cross_term) / determinant).alias(
            "per_year"
        ),
    )


def _is_training() -> Column:
    return is_plausible("height") & is_plausible("weight")


def _if_plausible(measure: str) -> Column:
    return when(is_plausible(measure), col(measure))
