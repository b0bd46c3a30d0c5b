"""Helpers for reshaping, unpivoting and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def fan_out(
    df: DataFrame, variants: Iterable[Mapping[str, Any]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per variant. Unlike a union, this scans ``df`` once.

    Each variant maps output columns to expressions or literals; all must use the same column order.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return df.select(*keep, inline(array(*structs)))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``col_name`` and ``value`` rows, casting the values to strings."""
    to_cast = [name for name, dtype in df.select(*columns).dtypes if dtype != "string"]
    string_df = df.withColumns({name: col(name).cast("string") for name in to_cast})
    return string_df.unpivot(list(keep), list(columns), "col_name", "value")


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that per-column reports list every column even for empty input."""
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row, allowMissingColumns=True)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    data = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(data), struct_type)
