"""Count missing values: nulls, empty strings and sentinel values.

Each row is encoded as a bitmask with one bit per predicate and column, and rows are counted per
bitmask. Computing counts after deduplication only requires shuffling the bitmask and a row
fingerprint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, lit, posexplode

from rostrum.functions.conditions import NA
from rostrum.functions.keys import quoted
from rostrum.operators.aggregates import count_by
from rostrum.operators.duplicates import count_copies, with_row_fingerprint
from rostrum.operators.reshape import fan_out, unpivot_columns, append_null_row

# Stage labels for the table before and after deduplication.
Stages = tuple[str, str]

# Predicates are SQL strings, which are much faster to pass to Spark than Columns for wide tables.
_IS_NULL = "isnull({0})"
_IS_EMPTY = "string({0}) <=> ''"
_IS_SENTINEL = "string({0}) <=> _sentinel"
_BITS_PER_WORD = 63


def null_counts(
    df: DataFrame, columns: Sequence[str] | None = None, stages: Stages | None = None
) -> DataFrame:
    """Return a single row with the null count for each column.

    If ``stages`` is given, return two rows labeled by ``stage``: before and after deduplication.
    """
    return _count_missing_values(df, columns or df.columns, stages, _IS_NULL)


def empty_counts(
    df: DataFrame, columns: Sequence[str] | None = None, stages: Stages | None = None
) -> DataFrame:
    """Like :func:`null_counts`, but count nulls and empty strings. Whitespace is not empty."""
    return sentinel_counts(df, columns, stages, sentinel="")


def sentinel_counts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    stages: Stages | None = None,
    sentinel: str = NA,
) -> DataFrame:
    """Like :func:`null_counts`, but count values that are null or exactly match ``sentinel``."""
    with_sentinel_df = df.withColumn("_sentinel", lit(sentinel))
    return _count_missing_values(
        with_sentinel_df, columns or df.columns, stages, f"{_IS_NULL} OR {_IS_SENTINEL}"
    )


def quality_report(df: DataFrame, stages: Stages, sentinel: str = NA) -> DataFrame:
    """Return row, null, empty, sentinel and distinct counts per ``stage`` and ``col_name``.

    The distinct count excludes missing values.
    """
    columns = df.columns
    templates = {"n_null": _IS_NULL, "n_empty": _IS_EMPTY, "n_na": _IS_SENTINEL}
    predicates = [
        template.format(quoted(name))
        for template in templates.values()
        for name in columns
    ]
    count_exprs = [
        _count_matching_rows(f"{metric_index * len(columns)} + col_index").alias(name)
        for metric_index, name in enumerate(templates)
    ]
    missing_counts_df = (
        _count_outcome_patterns(
            df.withColumn("_sentinel", lit(sentinel)), predicates, stages
        )
        .select("*", posexplode(lit(columns)).alias("col_index", "col_name"))
        .groupBy("stage", "col_name")
        .agg(F.sum("n_rows").alias("n_rows"), *count_exprs)
    )
    # Deduplication does not change distinct counts, so compute them once for both stages.
    distinct_counts_df = (
        unpivot_columns(df, columns)
        .distinct()
        .groupBy("col_name")
        .agg(count_if(~col("value").isin("", sentinel)).alias("n_distinct"))
    )
    return (
        missing_counts_df.join(distinct_counts_df, "col_name", "left")
        .fillna(0)
        .select(*missing_counts_df.columns, "n_distinct")
    )


def _count_missing_values(
    df: DataFrame,
    columns: Sequence[str],
    stages: Stages | None,
    predicate_template: str,
) -> DataFrame:
    patterns_df = _count_outcome_patterns(
        df, [predicate_template.format(quoted(name)) for name in columns], stages
    )
    group_keys = ["stage"] if stages else []
    count_exprs = [_count_matching_rows(index) for index in range(len(columns))]
    return (
        patterns_df.groupBy(*group_keys).agg(*count_exprs).toDF(*group_keys, *columns)
    )


def _count_outcome_patterns(
    df: DataFrame, predicates: Sequence[str], stages: Stages | None
) -> DataFrame:
    """Pack predicate results into the ``bits`` array and count rows per bitmask (and ``stage``)."""
    bitmask_columns = {}
    for start in range(0, len(predicates), _BITS_PER_WORD):
        chunk = enumerate(predicates[start : start + _BITS_PER_WORD])
        bit_exprs = [
            f"if({predicate}, {1 << position}L, 0L)" for position, predicate in chunk
        ]
        bitmask_columns[f"_bits_{start}"] = expr(" | ".join(bit_exprs))
    bitmask_df = df.withColumns(bitmask_columns)
    if stages is None:
        counts_df = append_null_row(
            count_by(bitmask_df, list(bitmask_columns), alias="n_rows")
        )
    else:
        copy_counts_df = count_copies(
            with_row_fingerprint(bitmask_df, list(bitmask_columns))
        )
        stage_totals_df = copy_counts_df.groupBy(*bitmask_columns).agg(
            F.sum("copies").alias("all"), count("*").alias("once")
        )
        stage_counts = zip(stages, (col("all"), col("once")))
        variants = [
            {"stage": stage, "n_rows": row_count} for stage, row_count in stage_counts
        ]
        counts_df = fan_out(
            append_null_row(stage_totals_df), variants, keep=list(bitmask_columns)
        )
    return counts_df.fillna(0).withColumn("bits", array(*bitmask_columns))


def _count_matching_rows(predicate_index: int | str) -> Column:
    """Build an aggregate over bitmasks that counts the rows matching the given predicate."""
    word_index = f"int(({predicate_index}) div {_BITS_PER_WORD})"
    bit_index = f"({predicate_index}) % {_BITS_PER_WORD}"
    return expr(f"sum(n_rows * getbit(bits[{word_index}], {bit_index}))")
