"""Aggregate expressions with constant-size state per group."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct, when


def has_multiple_values(
    value: Column | str, window: WindowSpec | None = None
) -> Column:
    """Check whether a group or ``window`` has more than one distinct non-null value.

    Much cheaper than a distinct count.
    """
    if window is None:
        return F.min(value) < F.max(value)
    return F.min(value).over(window) < F.max(value).over(window)


def max_by_non_null(column: str, order_by: Column) -> Column:
    """Return the non-null value of ``column`` with the largest ``order_by``.

    A null ``order_by`` ranks lowest. Ties are broken by the smallest value.
    """
    sort_key = struct(order_by.isNull(), -order_by.cast("bigint"), column)
    return F.min(when(isnotnull(column), sort_key))[column]
