"""Data profiling: row counts, cardinality and value ranges. Each profile scans its input once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from rostrum.operators.reshape import fan_out, unpivot_columns, union_all


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count in ``count``."""
    return df.agg(count("*").alias("count"))


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``table_name`` with ``n_columns`` and ``n_rows``."""
    return union_all(
        row_count(df).select(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("n_columns"),
            col("count").alias("n_rows"),
        )
        for name, df in tables.items()
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return ``col_name``, ``col_no``, ``data_type``, ``n_rows`` and ``non_null`` per column."""
    non_null_counts = array(*map(count, df.columns))
    return fan_out(
        df.agg(count("*").alias("n_rows"), non_null_counts.alias("filled")),
        [
            {
                "col_name": name,
                "col_no": index + 1,
                "data_type": data_type,
                "n_rows": col("n_rows"),
                "non_null": col("filled")[index],
            }
            for index, (name, data_type) in enumerate(df.dtypes)
        ],
    )


def distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact count of distinct non-null values per column, overall or ``by`` group.

    Multiple ``count_distinct`` calls would hash a key as wide as all columns for every cell.
    """
    columns = columns or [name for name in df.columns if name not in by]
    values = unpivot_columns(df, columns, keep=by).distinct()
    counts = [
        count(when(col("col_name") == name, col("value"))).alias(name)
        for name in columns
    ]
    return values.groupBy(*by).agg(*counts)


def min_max(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Return ``min_<column>`` and ``max_<column>`` for each column, overall or ``by`` group."""
    bounds = [
        bound
        for name in columns
        for bound in (
            F.min(name).alias(f"min_{name}"),
            F.max(name).alias(f"max_{name}"),
        )
    ]
    return df.groupBy(*by).agg(*bounds)


def summary_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``count``, ``mean``, sample ``stddev``, ``min``, ``max`` per numeric ``col_name``."""

    def build_stats(name: str) -> Column:
        value = col(name).cast("double")
        return struct(
            lit(name).alias("col_name"),
            count(value).alias("count"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("stddev"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )

    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    stats = array(*map(build_stats, columns or numeric_columns))
    return df.agg(stats.alias("columns")).select(inline("columns"))
