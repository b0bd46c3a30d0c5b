"""Register external tables in the session catalog so they can be queried with SQL."""

import threading

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rostrum.functions.keys import quoted

_DESCRIPTION = "Kept up to date by rostrum"
_LOCK = threading.Lock()


def qualified(database: str, name: str) -> str:
    """Return the quoted, fully qualified table name for use in SQL."""
    return f"{quoted(database)}.{quoted(name)}"


def publish(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType,
    format: str,
    **options: str,
) -> None:
    """Create or replace a catalog table over the files matching the ``path`` option.

    The table is external, so replacing it leaves the files untouched. An existing table that
    rostrum did not create raises ``ValueError``, since dropping it could delete its data.
    """
    table = qualified(database, name)
    with _LOCK:
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).description != _DESCRIPTION:
                raise ValueError(f"the catalog already has another table named {table}")
            spark.sql(f"DROP TABLE {table}")
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        spark.catalog.createTable(
            table, source=format, schema=schema, description=_DESCRIPTION, **options
        )
