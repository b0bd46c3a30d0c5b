"""Grouped counts and means. Null keys form their own group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from rostrum.functions.numbers import bin_start
from rostrum.operators.filters import filter_not_null


def count_by(
    df: DataFrame, keys: Sequence[str], column: str | None = None, alias: str = "count"
) -> DataFrame:
    """Count the rows per group, or the non-null values in ``column`` if given."""
    return df.groupBy(*keys).agg(count(column or "*").alias(alias))


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Return the exact count of distinct non-null values in ``column`` per group.

    Spark first shuffles on both key and value, which spreads a hot key across all tasks.
    """
    return df.groupBy(*keys).agg(count_distinct(column).alias(alias))


def conditional_counts(
    df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each named condition per group."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.groupBy(*keys).agg(*counts)


def mean_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute ``avg_<column>`` per group for each of ``columns``, ignoring nulls per column."""
    return df.groupBy(*keys).agg(*[avg(name).alias(f"avg_{name}") for name in columns])


def find_dependency_violations(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the keys that violate the functional dependency ``keys`` -> ``column``.

    ``n_values`` is the number of distinct non-null values found for each key.
    """
    # Sort the columns so a check and its reverse have the same first stage, which Spark can reuse.
    combinations = df.select(*sorted({*keys, column})).distinct()
    return count_by(combinations, keys, column, "n_values").filter(col("n_values") > 1)


def histogram(
    df: DataFrame, column: str, keys: Sequence[str], width: float
) -> DataFrame:
    """Return the ``count`` of values per group in each bin ``[bin_start, bin_start + width)``."""
    if width <= 0:
        raise ValueError(f"bins need a positive width, not {width}")
    binned = filter_not_null(df, column).withColumn(
        "bin_start", bin_start(col(column), width)
    )
    return count_by(binned, [*keys, "bin_start"])
