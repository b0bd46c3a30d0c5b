"""Skew-aware joins of facts to a derived table when its size and key distribution are unknown."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    explode,
    from_json,
    isnotnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from rostrum.functions.conditions import all_of
from rostrum.operators.aggregates import count_by
from rostrum.operators.ordering import top_k
from rostrum.operators.sieve import BLOCK_BYTES, PLAIN_TYPES, split_by_bloom_filter
from rostrum.sources.checkpoints import checkpoint_and_measure

BROADCAST_LIMIT_SETTING = "spark.rostrum.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20

# A key with more fact rows than this is hot, and gets one salt value per this many rows.
ROWS_PER_TASK_SETTING = "spark.rostrum.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
# Only the most frequent keys are salted; any other key has less than 0.1% of the fact rows.
MAX_HOT_KEYS = 1_000

# Hot keys are detected from a sample with this many fact rows per salt value.
_SAMPLED_PER_SALT = 1_000
_BYTES_PER_FIELD = 16
_SALT = "_salt"


class Lookup:
    """A checkpointed lookup table with unique keys that picks its join strategy by measured size.

    Up to ``spark.rostrum.broadcastLimitBytes``, the lookup is broadcast and the facts are not
    shuffled. Above it, both sides are shuffled and hot keys are salted in proportion to row count.

    Additional named aggregates are computed in the same pass and stored in ``totals``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], **aggregates: Column):
        self.keys = list(keys)
        self.rows, self.totals = checkpoint_and_measure(
            df, n_bytes=F.sum(_row_bytes(df.schema)), **aggregates
        )
        self.is_small = (self.totals["n_bytes"] or 0) <= broadcast_limit(
            df.sparkSession
        )

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` on the keys with a null-safe 'inner', 'left', 'semi' or 'anti' join.

        The result has the columns of ``facts``, followed by the lookup's non-key columns.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a lookup cannot be joined as {how!r}")
        if self.is_small:
            return null_safe_join(facts, broadcast(self.rows), self.keys, how)
        return self._salted_join(facts, how)

    def filter_few(self, facts: DataFrame, how: str) -> DataFrame:
        """Apply a 'semi' or 'anti' join optimized for few matches, shuffling only candidates."""
        if how not in ("semi", "anti"):
            raise ValueError(f"a lookup cannot filter as {how!r}")
        common = set(facts.dtypes) & set(self.rows.dtypes)
        hash_keys = sorted(
            name for name, dtype in common if name in self.keys and dtype in PLAIN_TYPES
        )
        limit = broadcast_limit(facts.sparkSession)
        if self.is_small or not hash_keys or limit < BLOCK_BYTES:
            return self.join(facts, how)
        key_hash = xxhash64(*hash_keys)
        candidates, unmatched = split_by_bloom_filter(
            facts, key_hash, self.rows.select(key_hash), limit
        )
        joined = self.join(candidates, how)
        return unmatched.union(joined) if how == "anti" else joined

    def _salted_join(self, facts: DataFrame, how: str) -> DataFrame:
        key_hash = xxhash64(*self.keys).cast("string")
        salt_counts = from_json(
            lit(json.dumps(estimate_salt_counts(facts, key_hash))), "map<string, int>"
        )
        n_salts = coalesce(salt_counts[key_hash], lit(1))
        # Salting by source partition ID spreads even identical rows and is stable on task retries.
        salted = facts.withColumn(_SALT, spark_partition_id() % n_salts)
        replicated = self.rows.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
        return null_safe_join(salted, replicated, [*self.keys, _SALT], how).drop(_SALT)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes at which a derived table is broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate tasks from ``spark.rostrum.rowsPerTask``, rounded up to a multiple of core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(n_rows / (_rows_per_task(spark) * n_cores)))


def estimate_salt_counts(facts: DataFrame, key: Column, weight: int = 1) -> dict:
    """Estimate the number of salt values (one per task) needed for each hot value of ``key``.

    Each fact row counts as ``weight`` rows.
    """
    rows_per_task = math.ceil(_rows_per_task(facts.sparkSession) / weight)
    per_salt = min(rows_per_task, _SAMPLED_PER_SALT)
    sample = facts.select(key.alias("key")).sample(per_salt / rows_per_task, seed=0)
    hot_keys = top_k(
        count_by(sample, ["key"]).filter(col("count") > per_salt), "count", MAX_HOT_KEYS
    )
    return {value: math.ceil(count / per_salt) for value, count in hot_keys.collect()}


def find_multivalued_keys(
    df: DataFrame, keys: Sequence[str], column: str, n_rows: int
) -> DataFrame:
    """Return keys with multiple distinct non-null ``column`` values and their exact ``n_values``.

    Each task holds its distinct values in memory, so rows are first repartitioned by key into
    fixed-size tasks based on ``n_rows``. Hot keys are salted and their values merged afterwards.
    """
    key_hash = xxhash64(*keys)
    hot_hashes = list(estimate_salt_counts(df, key_hash))
    salt = when(key_hash.isin(hot_hashes), spark_partition_id())
    # Spark optimizes a constant salt out of the grouping, which would force a second full shuffle.
    partition_keys = [*keys, _SALT] if hot_hashes else keys
    salted = df.filter(isnotnull(column)).select(*keys, column, salt.alias(_SALT))
    values = salted.repartition(
        estimate_task_count(df.sparkSession, n_rows), *partition_keys
    ).distinct()
    is_hot = isnotnull(_SALT)
    counts = values.groupBy(
        *keys, _SALT, when(is_hot, col(column)).alias("_value")
    ).count()
    partials = counts.filter(is_hot | (col("count") > 1)).drop(_SALT).distinct()
    return (
        partials.groupBy(*keys)
        .agg(F.sum("count").alias("n_values"))
        .filter(col("n_values") > 1)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    # Spark hashes a null-safe key as two fields, so use plain equality where it is equivalent.
    join_condition = all_of(
        equal_null(key, alias) if right.schema[key].nullable else col(key) == col(alias)
        for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def _row_bytes(schema: StructType) -> Column:
    size = lit(_BYTES_PER_FIELD * len(schema)).cast("bigint")
    for field in schema:
        if not isinstance(field.dataType, AtomicType):
            # Scale by 4, since an 8-byte number takes at least two characters in JSON.
            size += zeroifnull(octet_length(to_json(field.name))).cast("bigint") * 4
        elif isinstance(field.dataType, StringType | BinaryType):
            size += coalesce(octet_length(field.name), lit(0))
    return size
