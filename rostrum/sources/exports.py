"""CSV exports for external tools: a single directory containing only the current files."""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from rostrum.sources import filesystem
from rostrum.sources.csv_files import read_csv, write_csv

_SUCCESS_MARKER = "_SUCCESS"
# Names of the data files written by this run. File names are unique across all exports.
_OWN_FILES: set[str] = set()


def export_csv(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with ``df`` as CSV and read the export back.

    Data is written to a staging directory first, and ``_SUCCESS`` is present only while the output
    directory holds one complete export. Files exported earlier in this run are deleted. A directory
    with any other content is moved to ``_superseded`` instead.
    """
    spark = df.sparkSession
    parent, name = posixpath.split(output_dir)
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    staging = posixpath.join(parent, "_unfinished", version)
    write_csv(df, staging)

    old_files = _data_files(spark, output_dir)
    new_files = _data_files(spark, staging)
    _OWN_FILES.update(new_files)
    if old_files and _OWN_FILES.issuperset(old_files):
        for file in [_SUCCESS_MARKER, *old_files]:
            filesystem.remove(spark, posixpath.join(output_dir, file))
        _OWN_FILES.difference_update(old_files)
        for file in [*new_files, _SUCCESS_MARKER]:
            filesystem.move(
                spark, posixpath.join(staging, file), posixpath.join(output_dir, file)
            )
        filesystem.remove(spark, staging)
    else:
        if filesystem.glob(spark, output_dir):
            filesystem.move(
                spark, output_dir, posixpath.join(parent, "_superseded", version)
            )
        filesystem.move(spark, staging, output_dir)
    return read_csv(spark, output_dir, df.schema, multiline=True)


def _data_files(spark: SparkSession, directory: str) -> list[str]:
    names = map(
        posixpath.basename, filesystem.glob(spark, posixpath.join(directory, "*"))
    )
    return [name for name in names if name != _SUCCESS_MARKER]
