"""Missing-value predicates and helpers for combining conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, when

# Sentinel string for missing values in raw tables.
NA = "NA"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_not_null(*columns: str) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def any_missing(*columns: str) -> Column:
    """Check whether any of the string columns is null, empty or 'NA'. Never returns null."""
    return any_of(col(name).isNull() | col(name).isin("", NA) for name in columns)


def concat_matching_names(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the names of the conditions that are true, in order, with ``separator``."""
    return concat_ws(
        separator, *[when(cond, name) for name, cond in conditions.items()]
    )
