"""Readers for input tables, each a ``<name>.parquet`` file or directory in the data directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from rostrum.sources import catalog, filesystem, schemas


def scan_table(
    spark: SparkSession, data_dir: str, name: str, *, as_stored: bool = False
) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference.

    If ``as_stored`` is set or no schema is declared, the schema is inferred from the files.
    """
    reader = spark.read
    if name in schemas.BY_TABLE and not as_stored:
        reader = reader.schema(schemas.BY_TABLE[name])
    return reader.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def register_table(
    spark: SparkSession, data_dir: str, name: str, database: str
) -> None:
    """Register an input table in the catalog without copying its data."""
    schema = scan_table(spark, data_dir, name).schema
    (path,) = filesystem.glob(spark, posixpath.join(data_dir, f"{name}.parquet"))
    catalog.publish(spark, database, name, schema, "parquet", path=path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, splitting a large backlog across micro-batches."""
    # A streaming source needs a directory or a glob. Braces make a glob that also matches a file.
    pattern = posixpath.join(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(schemas.BY_TABLE[name])
    # The default maxFileAge silently skips late files over a week older than the newest file.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(pattern)


def create_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
