"""Column-level data cleaning. These transformations preserve the row count and do not shuffle."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rostrum.functions.conditions import NA
from rostrum.functions.numbers import parse_number


class RecodeRule(NamedTuple):
    """A rule that sets the target column to ``becomes`` where ``column`` matches ``equals``."""

    column: str
    equals: Any
    becomes: Any


def select_columns(
    df: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in the given order and apply the optional ``rename`` mapping."""
    selected = df.select(*columns)
    return (
        selected.toDF(*[rename.get(name, name) for name in columns])
        if rename
        else selected
    )


def recode(df: DataFrame, target: str, rules: Sequence[RecodeRule]) -> DataFrame:
    """Set ``target`` from the first matching rule, or leave it unchanged. Nulls never match."""
    value = col(target)
    for rule in reversed(rules):
        value = when(col(rule.column) == rule.equals, rule.becomes).otherwise(value)
    return df.withColumn(target, value)


def replace_values(df: DataFrame, column: str, mapping: Mapping[Any, Any]) -> DataFrame:
    """Replace values in ``column`` according to ``mapping``."""
    return df.replace(dict(mapping), subset=[column])


def nullify_sentinels(
    df: DataFrame, columns: Sequence[str], sentinels: Sequence[str] = (NA,)
) -> DataFrame:
    """Replace sentinel values with null, using an exact match after casting to string."""
    return df.withColumns(
        {c: when(~col(c).cast("string").isin(*sentinels), col(c)) for c in columns}
    )


def cast_measures(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given numeric types; invalid values become null."""
    return df.withColumns(
        {name: parse_number(col(name), dtype) for name, dtype in types.items()}
    )
