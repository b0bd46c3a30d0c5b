"""Audit and profile delivered CSV files, and derive lookup table updates from their records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, posexplode, sha2, size, when
from pyspark.sql.types import StructType

from rostrum.functions.conditions import NA
from rostrum.functions.numbers import is_number, parse_number
from rostrum.operators.aggregates import conditional_counts
from rostrum.operators.changes import latest_per_key
from rostrum.operators.filters import filter_not_null
from rostrum.operators.reshape import create_small_dataframe
from rostrum.operators.skew import Lookup
from rostrum.sources import csv_files, schemas
from rostrum.sources.checkpoints import checkpoint


def audit_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Count the records per file that pass or fail ``schema``, and flag duplicate files."""
    problem = col("problem")
    conditions = {
        "n_records": lit(True),
        "n_accepted": problem.isNull(),
        "n_bad_width": problem == csv_files.BAD_WIDTH,
        "n_bad_number": problem == csv_files.BAD_NUMBER,
    }
    counts = conditional_counts(
        csv_files.parse_landing_files(files, schema), ["file_name"], conditions
    )
    audited = find_duplicate_files(files).join(counts, "file_name", "left").fillna(0)
    return audited.select("file_name", *conditions, "copy_of")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return each ``file_name`` with ``copy_of``, the smallest file name with the same content.

    ``copy_of`` is null when that name is the file's own.
    """
    digests = checkpoint(
        files.select("file_name", sha2("content", 256).alias("digest"))
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.min("file_name").alias("original"), count("*").alias("n_files"))
        .filter(col("n_files") > 1)
    )
    matched = Lookup(originals, ["digest"]).join(digests, "left")
    return matched.select("file_name", nullif("original", "file_name").alias("copy_of"))


def latest_committees(records: DataFrame) -> DataFrame:
    """Return the latest record per NOC, ordered by ``file_name`` (nulls oldest) and position."""
    order_by = ["file_name", "record_no"]
    committees = filter_not_null(records, "noc").select(
        *schemas.REGIONS.names, *order_by
    )
    return latest_per_key(committees, ["noc"], order_by).drop(*order_by)


def infer_field_types(files: DataFrame, n_fields: int) -> DataFrame:
    """Infer the narrowest ``data_type`` for each ``field_no`` and count its values by type.

    Only records with exactly ``n_fields`` fields are used. A single 'NA' makes a field a string.
    """
    records = csv_files.split_fields(csv_files.split_records(files))
    cells = records.filter(size("fields") == n_fields).select(posexplode("fields"))
    value_types = cells.select(
        (col("pos") + 1).alias("field_no"), _classify_value(col("col")).alias("kind")
    )
    field_numbers = [(index + 1,) for index in range(n_fields)]
    classified = value_types.unionByName(
        create_small_dataframe(files.sparkSession, field_numbers, "field_no int"),
        allowMissingColumns=True,
    )
    kind = col("kind")
    conditions = {
        "n_empty": kind == "empty",
        "n_na": kind == "na",
        "n_integer": kind.isin("int", "bigint"),
        "n_decimal": kind == "double",
        "n_text": kind == "text",
    }
    counts = conditional_counts(
        classified, ["field_no"], {**conditions, "n_wide": kind == "bigint"}
    )
    data_type = (
        when(col("n_na") + col("n_text") > 0, "string")
        .when(col("n_decimal") > 0, "double")
        .when(col("n_wide") > 0, "bigint")
        .when(col("n_integer") > 0, "int")
        .otherwise("string")
    )
    return counts.select("field_no", data_type.alias("data_type"), *conditions)


def _classify_value(value: Column) -> Column:
    integer_value = parse_number(value, "bigint", padded=False)
    return (
        when(value.isNull(), "empty")
        .when(value == NA, "na")
        .when(~is_number(value, "double", padded=False), "text")
        .when(integer_value.between(-(2**31), 2**31 - 1), "int")
        .when(integer_value.isNotNull(), "bigint")
        .otherwise("double")
    )
