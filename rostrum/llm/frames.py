"""Shared helpers for corpus operators: text columns, bounded sampling and intermediate tables."""

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    pmod,
    transform,
    xxhash64,
)

from rostrum.sources import filesystem
from rostrum.sources.checkpoints import get_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BYTES_PER_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_RANGE = 1 << 52


def valid_text() -> Column:
    """Return the ``text`` column as valid UTF-8, treating null as an empty string."""
    return make_valid_utf8(coalesce("text", lit("")))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return coalesce("text", lit("")).cast("binary")


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Use this when ``func`` takes many slices of a large binary value. Inside a higher-order array
    function, Spark would otherwise copy the whole value for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across retries."""
    return pmod(xxhash64(*columns), lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(
    rows: DataFrame, max_rows: int, by: Sequence[Column | str]
) -> DataFrame:
    """Return a uniform, deterministic sample of at most ``max_rows`` rows, hashed on ``by``.

    Rows are first filtered within their partitions, so the cost does not grow with the task count.
    """
    fraction = (1.2 * max_rows + 50) / max(rows.count(), 1)
    sample_key = deterministic_uniform(*by)
    return rows.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def disable_batch_byte_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager within which Arrow batches are limited by row count only.

    This is sufficient for narrow numeric rows, and avoids a batch size check after every row.
    """
    return _temporary_conf(spark, _MAX_BYTES_PER_BATCH_CONF, str(2**31 - 1))


class Scratch:
    """Intermediate Parquet tables in the shared checkpoint directory that survive executor loss.

    When used as a context manager, it deletes its tables on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = posixpath.join(
            get_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        filesystem.remove(self._spark, self._folder)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` to Parquet, release their shuffle files and read them back."""
        path = posixpath.join(self._folder, uuid.uuid4().hex)
        with _temporary_conf(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            rows.write.parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage without cleanup, so a lazy result can read them."""
    return Scratch(rows.sparkSession).store(rows)


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
