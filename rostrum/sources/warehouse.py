"""Versioned tables that a job can safely overwrite while reading from them.

Overwriting a directory in place deletes the old rows before the new ones exist. Instead, each write
goes to a new numbered subdirectory and is committed only once Spark writes its ``_SUCCESS`` marker.
An interrupted job therefore leaves either the old or the new version, and uncommitted files are
ignored. The active directories contain exactly the current rows, and the session catalog is updated
to point to them after each write. Concurrent writers to the same table are not supported.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod
from pyspark.sql.types import StructType

from rostrum.sources import catalog, filesystem
from rostrum.sources.checkpoints import get_checkpoint_dir
from rostrum.sources.csv_files import WRITTEN_CSV_OPTIONS, write_csv
from rostrum.sources.exports import export_csv

log = logging.getLogger(__name__)

# Supported storage formats and their reader options.
FORMATS = {"parquet": {}, "orc": {}, "csv": WRITTEN_CSV_OPTIONS}
N_BUCKETS = 16

_ALL_BUCKETS = (1 << N_BUCKETS) - 1
_BUCKET = "_bucket"
_FOLDER_NAME_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<mode>replace|append|buckets)(?P<buckets>[0-9a-f]+)?"
    r"(-batch(?P<batch>\d+))?-\w+(\.(?P<format>\w+))?"
)
# Names of the subdirectories written by this run. Names are unique across all tables.
_OWN_WRITES: set[str] = set()


class _Write(NamedTuple):
    number: int
    mode: str
    buckets: int  # bitmask of the buckets covered by this write
    batch_id: int
    format: str
    folder: str


class Table:
    """A versioned table, registered under its directory name. New writes use ``format``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        format: str = "parquet",
        database: str = "default",
    ):
        if format not in FORMATS:
            raise ValueError(f"cannot store {format}, only {', '.join(FORMATS)}")
        self.spark = spark
        self.path = path
        self.name = posixpath.basename(path)
        self.format = format
        self.database = database
        self.schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._writes())

    def folders(self) -> list[str]:
        """Return the directories that contain the current rows, oldest first."""
        return self._folders(_active_writes(self._writes()))

    def superseded_folders(self) -> list[str]:
        """Return the directories of superseded writes, which a retention policy may delete."""
        writes = self._writes()
        active = _active_writes(writes)
        return [write.folder for write in writes if write not in active]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has already been committed."""
        return any(write.batch_id >= batch_id for write in self._writes())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that does not reflect later writes.

        A table that has a ``schema`` but was never written is read as empty.
        """
        active = _active_writes(self._writes())
        if not active and self.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return self._load(active)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        The previous version is retained for readers still using it. Older versions written by this
        run are deleted, so they do not accumulate across reruns or micro-batches.
        """
        return self._write(df, "replace", batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Atomically append ``df`` and return the number of rows written."""
        if active := _active_writes(self._writes()):
            if (self._load(active).dtypes, max(active).format) != (
                df.dtypes,
                self.format,
            ):
                raise ValueError(
                    f"{self.format} columns {df.dtypes} do not match {self.name}"
                )
        return self._write(df, "append", batch_id)

    def rewrite_buckets(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Apply ``transform`` to the buckets for the keys in ``keys_df``, leaving others unchanged.

        Rows are bucketed by a hash of the columns of ``keys_df``, which must be the same in every
        call. If the last write was not bucketed, the entire table is rewritten.
        """
        bucket = pmod(F.hash(*keys_df.columns), lit(N_BUCKETS))
        mask = sum(
            1 << bucket_id
            for (bucket_id,) in keys_df.select(bucket).distinct().collect()
        )
        if not mask:
            return
        writes = self._writes()
        if any(write.mode != "buckets" for write in _active_writes(writes)):
            mask = _ALL_BUCKETS
        df = transform(self._load(_active_writes(writes, mask))).withColumn(
            _BUCKET, bucket
        )
        # Unlike repartitioning, rebalancing splits a skewed bucket across tasks.
        self._write(df.hint("rebalance", _BUCKET), f"buckets{mask:x}", batch_id)

    def compact(self) -> int:
        """Compact all active writes into one, preserving the last committed batch ID."""
        last_batch_id = max((write.batch_id for write in self._writes()), default=-1)
        return self.replace(self.read(), last_batch_id if last_batch_id >= 0 else None)

    def publish(self) -> None:
        """Point the table's catalog entry at the active directories. Called after every write."""
        active = _active_writes(self._writes())
        latest = max(active)
        root = posixpath.dirname(latest.folder)
        subdirs = [folder.removeprefix(f"{root}/") for folder in self._folders(active)]
        path = posixpath.join(
            root, subdirs[0] if len(subdirs) == 1 else f"{{{','.join(subdirs)}}}"
        )
        options = FORMATS[latest.format] | {"path": path}
        schema = self.schema or self._load(active).schema
        catalog.publish(
            self.spark, self.database, self.name, schema, latest.format, **options
        )

    def _write(self, df: DataFrame, mode: str, batch_id: int | None) -> int:
        expired_folders = self.superseded_folders()
        version = max((write.number for write in self._writes()), default=0) + 1
        batch_suffix = "" if batch_id is None else f"-batch{batch_id}"
        folder_name = (
            f"{version:08d}-{mode}{batch_suffix}-{uuid.uuid4().hex[:12]}.{self.format}"
        )
        folder = posixpath.join(self.path, folder_name)
        observation = Observation()
        self._save(df.observe(observation, count("*").alias("n_rows")), folder)
        if not filesystem.glob(self.spark, posixpath.join(folder, "_SUCCESS")):
            raise RuntimeError(
                "tables need mapreduce.fileoutputcommitter.marksuccessfuljobs=true"
            )
        _OWN_WRITES.add(folder_name)
        self.schema = df.drop(_BUCKET).schema
        n_rows = observation.get["n_rows"]
        log.info(
            "%s: %s, %d rows of %s", self.name, mode, n_rows, self.schema.simpleString()
        )
        if not n_rows and not self.folders():
            # Empty buckets leave no data files to infer the schema from.
            return self.replace(self.read(), batch_id)

        self.publish()
        for folder in expired_folders:
            if posixpath.basename(folder) in _OWN_WRITES:
                filesystem.remove(self.spark, folder)
                _OWN_WRITES.remove(posixpath.basename(folder))
        return n_rows

    def _writes(self) -> list[_Write]:
        writes = []
        for marker in filesystem.glob(
            self.spark, posixpath.join(self.path, "*", "_SUCCESS")
        ):
            folder = posixpath.dirname(marker)
            if match := _FOLDER_NAME_PATTERN.fullmatch(posixpath.basename(folder)):
                version = int(match["number"])
                batch_id = int(match["batch"] or -1)
                mask = int(match["buckets"], 16) if match["buckets"] else _ALL_BUCKETS
                format = match["format"] or "parquet"
                writes.append(
                    _Write(version, match["mode"], mask, batch_id, format, folder)
                )
        return sorted(writes)

    def _folders(self, active: dict[_Write, int]) -> list[str]:
        folders = []
        for write, mask in sorted(active.items()):
            if write.mode == "buckets":
                paths = filesystem.glob(
                    self.spark, posixpath.join(write.folder, f"{_BUCKET}=*")
                )
                folders += [
                    path for path in paths if mask >> int(path.rpartition("=")[2]) & 1
                ]
            else:
                folders.append(write.folder)
        return folders

    def _save(self, df: DataFrame, folder: str) -> None:
        partition_columns = [_BUCKET] if _BUCKET in df.columns else []
        if self.format == "csv":
            write_csv(df, folder, partition_columns)
        else:
            df.write.save(folder, self.format, partitionBy=partition_columns)

    def _load(self, active: dict[_Write, int]) -> DataFrame:
        format = max(active).format if active else self.format
        return self.spark.read.load(
            self._folders(active), format, self.schema, **FORMATS[format]
        )


class Warehouse:
    """A directory of named tables, registered in the catalog under ``database``.

    ``root`` defaults to a new directory under the cluster's shared checkpoint directory.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str = "default"
    ):
        self.spark = spark
        self.root = root or posixpath.join(
            get_checkpoint_dir(spark), f"warehouse-{uuid.uuid4().hex}"
        )
        self.database = database

    def table(self, name: str, format: str = "parquet") -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        return Table(self.spark, posixpath.join(self.root, name), format, self.database)

    def materialize(
        self, df: DataFrame, name: str, format: str = "parquet"
    ) -> DataFrame:
        """Create or overwrite the named table with ``df`` and read it back."""
        table = self.table(name, format)
        table.replace(df)
        return table.read()

    def export(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite ``exports/<name>`` with ``df`` as CSV and read the export back."""
        return export_csv(df, posixpath.join(self.root, "exports", name))

    def table_names(self) -> list[str]:
        """Return the names of all stored tables."""
        markers = filesystem.glob(
            self.spark, posixpath.join(self.root, "*", "*", "_SUCCESS")
        )
        candidates = [marker.split("/")[-3:-1] for marker in markers]
        return sorted(
            {
                name
                for name, write in candidates
                if _FOLDER_NAME_PATTERN.fullmatch(write)
            }
        )

    def publish(self) -> None:
        """Register all stored tables, for catalogs that do not persist between runs."""
        for name in self.table_names():
            self.table(name).publish()


def _active_writes(
    writes: Sequence[_Write], mask: int = _ALL_BUCKETS
) -> dict[_Write, int]:
    """Map each write with current rows in the ``mask`` buckets to its bitmask of active buckets."""
    active = {}
    for write in reversed(writes):
        if mask & write.buckets:
            active[write] = mask & write.buckets
        if write.mode != "append":
            mask &= ~write.buckets
    return active
