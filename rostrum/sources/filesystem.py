"""Hadoop FileSystem wrappers for file operations that PySpark does not expose."""

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern``."""
    fs, path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a path. Callers must only pass paths they wrote during this run."""
    fs, path = _resolve(spark, location)
    fs.delete(path, True)


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
