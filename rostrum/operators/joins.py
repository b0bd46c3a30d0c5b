"""Joins between fact tables and stored lookup tables, and audits of their match rates.

These joins use no hints. Spark broadcasts a lookup whose files are below the broadcast threshold;
otherwise it shuffles both sides, and adaptive query execution splits skewed partitions. For
lookups derived from the facts, whose size Spark cannot estimate, see :mod:`rostrum.operators.skew`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from rostrum.operators.duplicates import distinct_values
from rostrum.operators.filters import filter_not_null


def build_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return distinct pairs of ``key`` and non-null ``value``. Keys are not necessarily unique."""
    return distinct_values(filter_not_null(df, value), [key, value])


def left_lookup(facts: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left join ``facts`` to ``lookup``: one row per match, or null attributes if unmatched.

    The join key is the first column of the result, and null keys never match.
    """
    fact_columns = {name.lower() for name in facts.columns} - {on.lower()}
    if ambiguous := [name for name in lookup.columns if name.lower() in fact_columns]:
        raise ValueError(
            f"both sides of the lookup on {on} have the columns {ambiguous}"
        )
    return facts.join(lookup, on, "left")


def enrich(facts: DataFrame, lookups: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Apply :func:`left_lookup` for each (lookup, join key) pair in order."""
    for lookup, on in lookups:
        facts = left_lookup(facts, lookup, on)
    return facts


def join_audit(facts: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Compute ``rows_before``, ``rows_after`` and ``unmatched_rows`` for a left join.

    Only per-key counts are joined, so the audit stays cheap even if the full join would explode.
    """
    fact_counts = facts.groupBy(on).agg(count("*").alias("n_facts"))
    match_counts = lookup.groupBy(on).agg(count("*").alias("n_matches"))
    metrics = {
        "rows_before": col("n_facts"),
        "rows_after": col("n_facts") * coalesce("n_matches", lit(1)),
        "unmatched_rows": when(isnull("n_matches"), col("n_facts")),
    }
    return fact_counts.join(match_counts, on, "left").agg(
        *[coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in metrics.items()]
    )
