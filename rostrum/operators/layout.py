"""Repartitioning and partition statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id


def repartition_table(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition round-robin, so that partitions are balanced regardless of data skew."""
    return rows.repartition(n_partitions)


def partition_count(rows: DataFrame) -> int:
    """Return the number of partitions, including empty ones. Triggers any shuffle in the plan."""
    return rows.select().rdd.getNumPartitions()


def partition_profile(rows: DataFrame) -> DataFrame:
    """Return ``partition_id`` and ``n_rows`` for each non-empty partition."""
    partition_id = spark_partition_id().alias("partition_id")
    return rows.groupBy(partition_id).agg(count("*").alias("n_rows"))
