"""Sorting and ranking. Nulls come first in ascending order and last in descending order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc


def sort_by(
    df: DataFrame,
    column: str,
    *,
    descending: bool = False,
    tie_break: Sequence[str] | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Sort globally by ``column``, then ascending by ``tie_break`` (default: all other columns).

    Tie-breaking prevents skew: rows with equal sort keys go to the same task, and when ranking by
    count most rows share the same low value.

    ``n_partitions`` sets the number of range partitions. By default it is capped at the session's
    shuffle partition count, so partitions grow with the table and eventually spill to disk.
    """
    if tie_break is None:
        tie_break = [name for name in df.columns if name != column]
    sort_keys = [desc(column) if descending else asc(column), *tie_break]
    if n_partitions is not None:
        df = df.repartitionByRange(n_partitions, *sort_keys)
    return df.orderBy(*sort_keys)


def top_k(
    df: DataFrame, column: str, k: int, tie_break: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``k`` largest rows by ``column``. Each task keeps ``k``, avoiding a full sort."""
    return sort_by(df, column, descending=True, tie_break=tie_break).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, numbered from 1 in ``place``.

    For ``k`` up to 1,000, Spark applies the window group limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
