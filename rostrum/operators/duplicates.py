"""Duplicate detection and deduplication. All comparisons are null-safe.

Every operator here is an aggregation, so partial aggregation collapses duplicates within each task
before the shuffle, and heavily duplicated rows do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from rostrum.functions.aggregates import has_multiple_values
from rostrum.functions.conditions import concat_matching_names
from rostrum.functions.keys import fingerprint, quoted
from rostrum.operators.sieve import BLOCK_BYTES, PLAIN_TYPES, split_by_bloom_filter
from rostrum.operators.skew import Lookup, broadcast_limit


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of values in ``columns``."""
    return df.select(*columns).distinct()


def with_row_fingerprint(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Replace the string and integer columns not in ``keep`` with a single ``_fingerprint``."""
    hashable_columns = [
        name for name, dtype in df.dtypes if dtype in ("string", "int", "bigint")
    ]
    to_hash = [name for name in hashable_columns if name not in keep]
    return (
        df.withColumn("_fingerprint", fingerprint(to_hash)).drop(*to_hash)
        if to_hash
        else df
    )


def drop_duplicates(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on all columns, then select the ``keep`` columns if given.

    Spark cannot prune columns below a full-row distinct. If at most half of the columns are kept,
    the rest are shuffled as a 32-byte fingerprint. Wider rows are shuffled only if their hash may
    be duplicated; that path scans ``df`` three times, so ``df`` must be deterministic.
    """
    if keep is not None and 2 * len(keep) <= len(df.columns):
        return with_row_fingerprint(df, keep).distinct().select(*keep)
    deduplicated = _deduplicate_wide_rows(df)
    return deduplicated if keep is None else deduplicated.select(*keep)


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def find_duplicates(
    df: DataFrame, columns: Sequence[str] | None = None, count_column: str | None = None
) -> DataFrame:
    """Return the combinations of ``columns`` (default: all) that occur more than once.

    If ``count_column`` is given, only rows where it is non-null are counted.
    """
    columns = columns or df.columns
    occurrences = count(count_column or "*").alias("_occurrences")
    counts = (
        _filter_duplicate_candidates(df, columns).groupBy(*columns).agg(occurrences)
    )
    return counts.filter(col("_occurrences") > 1).drop("_occurrences")


def find_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys whose rows conflict, with ``n_rows``, ``n_versions``, ``differing_columns``."""
    value_columns = [name for name in df.columns if name not in keys]
    versions = count_copies(_filter_duplicate_candidates(df, keys))
    # Wrap each column in a struct, which is never null, so that null counts as a distinct value.
    conflict_flags = {name: has_multiple_values(struct(name)) for name in value_columns}
    summary = versions.groupBy(*keys).agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_versions"),
        concat_matching_names(conflict_flags).alias("differing_columns"),
    )
    return summary.filter(col("n_versions") > 1)


def _deduplicate_wide_rows(df: DataFrame) -> DataFrame:
    """Deduplicate, shuffling and fully comparing only the rows whose hash may be duplicated."""
    hash_columns = [quoted(name) for name, dtype in df.dtypes if dtype in PLAIN_TYPES]
    limit = broadcast_limit(df.sparkSession)
    if df.isStreaming or not hash_columns or limit < BLOCK_BYTES:
        return df.distinct()
    row_hash = xxhash64(*hash_columns)
    duplicates = df.groupBy(row_hash.alias("_hash")).count().filter(col("count") > 1)
    candidates, unique_rows = split_by_bloom_filter(
        df, row_hash, duplicates.select("_hash"), limit
    )
    return unique_rows.union(candidates.distinct())


def _filter_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows that may be duplicates on ``columns``, shuffling only a hash for the rest."""
    hashed = df.withColumn("_hash", xxhash64(*columns))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(col("count") > 1).drop("count")
    )
    return Lookup(duplicate_hashes, ["_hash"]).join(hashed, "semi").drop("_hash")
