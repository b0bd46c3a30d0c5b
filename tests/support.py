"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rostrum.catalogue import Job, get_reference_sql
from rostrum.sources import schemas

# A synthetic entry; tests override only the columns they exercise.
DEFAULT_ENTRY = {
    "id": 1,
    "name": "Ann Example",
    "sex": "F",
    "age": "24",
    "height": "170",
    "weight": "60",
    "team": "Northland",
    "noc": "NOR",
    "games": "2001 Summer",
    "year": 2001,
    "season": "Summer",
    "city": "Northport",
    "sport": "Rowing",
    "event": "Rowing Single",
    "medal": "NA",
}


def make_entry(**changes) -> dict:
    return DEFAULT_ENTRY | changes


def make_message(
    message_id: int, change_kind: str | None, day: int | None = 1, **changes
) -> dict:
    sent_at = day and datetime(2025, 7, day, 12)
    envelope = {
        "message_id": message_id,
        "sent_at": sent_at,
        "change_kind": change_kind,
    }
    return envelope | make_entry(**changes)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(rows, schema), schema)


def make_entries_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, schemas.ENTRIES)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every source table to a data directory; omitted tables get an empty file."""
    for name in schemas.BY_TABLE:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def add_file(data_dir: Path, table: str, rows: Iterable[Mapping | tuple]) -> Path:
    """Append a Parquet part file to a table and return its path."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_arrow_table(rows, schemas.BY_TABLE[table]), file)
    return file


def read_rows(data_dir: str, table: str = "athlete_events") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(data_dir, get_reference_sql(job)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    if isinstance(table, DataFrame):
        return [tuple(row) for row in table.collect()]
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if not all(
            _is_same(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ):
            raise AssertionError(f"got {actual_row}, expected {expected_row}")
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_bytes(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Return the shuffle bytes written while building and fully evaluating a DataFrame."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    build_df().write.format("noop").mode("overwrite").save()
    return get_total_shuffle_write() - bytes_before


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _sort_key(row: tuple) -> list:
    rounded = [
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    ]
    return [(value is not None, value) for value in rounded]


def _is_same(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected
