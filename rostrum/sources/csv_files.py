"""I/O for CSV with a header: directories, or landing files as ``file_name``, ``content`` rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    explode,
    floor,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructType

from rostrum.functions.conditions import any_of
from rostrum.functions.numbers import parse_number

BAD_WIDTH = "bad_width"
BAD_NUMBER = "bad_number"

# Multiline CSV files are not splittable, so cap their size.
RECORDS_PER_FILE = 1_000_000
# Repartition landing records in chunks of this size, so large files are parsed in parallel.
_RECORDS_PER_CHUNK = 64

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reader options for files written by :func:`write_csv`.
WRITTEN_CSV_OPTIONS = _DIALECT | {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
}
# Matches one field, either quoted (with inner quotes doubled) or unquoted, and its trailing comma.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files; without a ``schema``, Spark infers the types in an extra pass.

    Empty fields become null and all other text is preserved, including 'NA'. Records may end in
    LF, CRLF or CR. With ``multiline`` they must end in LF, and quoted values may span lines.
    """
    reader = spark.read.options(**(WRITTEN_CSV_OPTIONS if multiline else _DIALECT))
    return reader.csv(path, schema=schema, header=True, inferSchema=schema is None)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new directory of CSV files, readable by :func:`read_csv` with ``multiline``.

    All values round-trip unchanged, except that empty strings are read back as null. Values are
    quoted only when necessary.
    """
    # Quote single-column records, or a blank value would be skipped as an empty line.
    is_single_column = len(df.columns) - len(partition_by) == 1
    writer = df.write.options(**_DIALECT, maxRecordsPerFile=RECORDS_PER_FILE)
    writer.partitionBy(*partition_by).csv(
        path, header=True, quoteAll=is_single_column, lineSep="\n"
    )


def read_landing_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a landing directory as one row of ``file_name`` and ``content`` per non-empty file."""
    files = spark.read.text(path, wholetext=True)
    # Spark URL-encodes file names but leaves '+' literal; escape it so it isn't decoded as a space.
    name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files.select(name.alias("file_name"), col("value").alias("content"))


def split_records(files: DataFrame) -> DataFrame:
    """Split files into rows of ``file_name``, ``record_no`` and ``record``, skipping headers.

    Records end in LF, CRLF, CR or EOF. Empty lines are ignored.
    """
    lines = posexplode_outer(array_remove(split("content", r"[\r\n]+"), ""))
    records = files.select("file_name", lines.alias("record_no", "record")).filter(
        "record_no > 0"
    )
    return records.repartition(
        "file_name", floor(col("record_no") / _RECORDS_PER_CHUNK)
    )


def split_fields(records: DataFrame) -> DataFrame:
    """Add ``fields``: an array of each record's unquoted values, with null for empty fields.

    ``from_csv`` is unsuitable here: it does not expose the field count, and drops NUL and U+FFFF.
    """
    record = col("record")
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    fields = when(record.contains('"'), raw_fields).otherwise(split(record, ","))
    # A generator is evaluated once per record; a plain column would be recomputed by each filter.
    return records.withColumn("fields", explode(array(transform(fields, _unquote))))


def parse_landing_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse landing file records against a schema of string and numeric columns.

    The result has the columns of :func:`split_records` and ``schema``, plus ``problem``,
    which is null for a valid record and otherwise ``BAD_WIDTH`` or ``BAD_NUMBER``.
    """
    raw_values = {
        field.name: get("fields", index) for index, field in enumerate(schema)
    }
    numbers = {
        field.name: parse_number(
            raw_values[field.name], field.dataType.simpleString(), padded=False
        )
        for field in schema
        if field.dataType != StringType()
    }
    has_bad_number = any_of(
        raw_values[name].isNotNull() & numbers[name].isNull() for name in numbers
    )
    problem = when(size("fields") != len(schema), BAD_WIDTH).when(
        has_bad_number, BAD_NUMBER
    )
    records = split_fields(split_records(files))
    return records.withColumns({**raw_values, **numbers, "problem": problem}).drop(
        "fields"
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
