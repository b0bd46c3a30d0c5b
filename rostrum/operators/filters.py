"""Parameterized row filters that support predicate pushdown into Parquet scans."""

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from rostrum.functions.conditions import all_not_null


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Keep rows where ``column`` equals ``value``; ``None`` matches nulls."""
    return filter_in(df, column, [value])


def filter_in(df: DataFrame, column: str, values: Collection[Any]) -> DataFrame:
    """Keep rows where ``column`` is in ``values``; nulls match only if ``None`` is listed."""
    is_listed = col(column).isin([value for value in values if value is not None])
    return df.filter(is_listed | isnull(column) if None in values else is_listed)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all of ``columns`` are non-null."""
    return df.filter(all_not_null(*columns))
