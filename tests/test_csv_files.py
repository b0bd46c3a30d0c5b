"""Test CSV ingestion and export with synthetic files, some intentionally malformed."""

import csv
import io
import itertools
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from rostrum.jobs import files
from rostrum.operators.layout import partition_profile
from rostrum.plans.archive import Archive
from rostrum.sources import csv_files
from rostrum.sources.tables import scan_table
from tests.support import (
    assert_same_rows,
    make_entry,
    make_df,
    physical_plan,
    settings,
    to_tuples,
)

LANDING_FILES_SCHEMA = "file_name string, content string"


def all_texts(alphabet, max_length):
    sizes = range(max_length + 1)
    return [
        "".join(chars)
        for size in sizes
        for chars in itertools.product(alphabet, repeat=size)
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_reads_files_with_any_line_ending(spark, tmp_path, ending):
    lines = ["code,region,rank", 'AAA,"Left, Right",1', "BBB,NA,", 'CCC," a ""b"" ",3']
    (tmp_path / "regions.csv").write_bytes(ending.join(lines).encode())
    expected = [("AAA", "Left, Right", 1), ("BBB", "NA", None), ("CCC", ' a "b" ', 3)]

    inferred_df = csv_files.read_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == [
        ("code", "string"),
        ("region", "string"),
        ("rank", "int"),
    ]
    assert_same_rows(inferred_df, expected)

    landing_df = csv_files.read_landing_files(spark, str(tmp_path))
    parsed_df = csv_files.parse_landing_files(landing_df, inferred_df.schema)
    expected_with_file_name = [("regions.csv", *row) for row in expected]
    assert_same_rows(
        parsed_df.select("file_name", *inferred_df.columns), expected_with_file_name
    )


def test_export_round_trips_special_characters(spark, tmp_path):
    texts = (
        all_texts('a ,"\\\r\n', 4)
        + all_texts("#\t\0\ufeff\u2028😀", 2)
        + ["first", "NA", None]
    )
    df = make_df(spark, [(text, text) for text in texts], "first string, last string")
    csv_files.write_csv(df, str(tmp_path / "export"))
    reloaded_df = csv_files.read_csv(
        spark, str(tmp_path / "export"), df.schema, multiline=True
    )
    assert_same_rows(reloaded_df, [(text or None, text or None) for text in texts])


def test_export_uses_minimal_quoting(spark, tmp_path):
    values = [(1, "plain", None, "a,b", 'a"b', "a\rb", "a\nb")]
    df = make_df(
        spark,
        values,
        "a int, b string, c string, d string, e string, f string, g string",
    )
    csv_files.write_csv(df.coalesce(1), str(tmp_path / "export"))
    (file,) = (tmp_path / "export").glob("*.csv")
    assert file.read_bytes() == b'a,b,c,d,e,f,g\n1,plain,,"a,b","a""b","a\rb","a\nb"\n'


@pytest.mark.parametrize("partitions", [[], ["part"]])
def test_single_column_export_preserves_blank_records(spark, tmp_path, partitions):
    texts = [None, "", " ", "\t", "a"]
    df = make_df(spark, [(text, 1) for text in texts], "text string, part int")
    csv_files.write_csv(
        df.select("text", *partitions), str(tmp_path / "export"), partitions
    )
    paths = [str(file) for file in tmp_path.rglob("*.csv")]
    reloaded_df = csv_files.read_csv(
        spark, paths, df.select("text").schema, multiline=True
    )
    assert_same_rows(reloaded_df, [(text or None,) for text in texts])


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parses_python_csv_writer_output(spark, quoting):
    texts = all_texts('a ,"\\', 4) + all_texts("#\t\0\ufeff\uffff\u2028😀", 2)
    content = io.StringIO()
    csv.writer(content, quoting=quoting).writerows(
        [text] * 3 for text in ["header", *texts]
    )
    landing_df = make_df(spark, [("file", content.getvalue())], LANDING_FILES_SCHEMA)

    schema = StructType.fromDDL("a string, b string, c string")
    parsed_df = csv_files.parse_landing_files(landing_df, schema)

    expected = [(*[text or None] * 3, None) for text in texts]
    assert_same_rows(parsed_df.select("a", "b", "c", "problem"), expected)


def test_classifies_malformed_records(spark):
    lines = [
        "",
        "number,text",
        "1,a",
        "",
        "1",
        "1,a,",
        "x,a",
        " 1,a",
        "2147483648,a",
        ",",
        "x",
    ]
    landing_df = make_df(spark, [("file", "\r\n".join(lines))], LANDING_FILES_SCHEMA)
    parsed_df = csv_files.parse_landing_files(
        landing_df, StructType.fromDDL("number int, text string")
    )
    expected_errors = [None, *["bad_width"] * 2, *["bad_number"] * 3, None, "bad_width"]
    assert_same_rows(
        parsed_df.select("record_no", "problem"), enumerate(expected_errors, 1)
    )


def test_large_file_is_split_across_partitions(spark):
    n_records = 20_000
    landing_df = make_df(
        spark, [("large", ("x" * 60 + "\n") * (n_records + 1))], LANDING_FILES_SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes = [
            size
            for _, size in to_tuples(
                partition_profile(csv_files.split_records(landing_df))
            )
        ]
    assert sum(sizes) == n_records and max(sizes) < n_records / 5


def test_load_matches_audit_counts_and_is_idempotent(spark, awkward_dir, warehouse):
    for _ in range(2):
        files.load_entry_files(spark, awkward_dir, warehouse.root)
    audit = files.entry_file_audit(spark, awkward_dir).collect()

    accepted_df = (
        warehouse.table("delivered_entries").read().groupBy("file_name").count()
    )
    assert_same_rows(
        accepted_df,
        [(row.file_name, row.n_accepted) for row in audit if row.n_accepted],
    )
    rejected_df = (
        warehouse.table("delivered_entries_rejected")
        .read()
        .groupBy("file_name")
        .count()
    )
    expected = [
        (row.file_name, row.n_records - row.n_accepted)
        for row in audit
        if row.n_records
    ]
    assert_same_rows(rejected_df, expected)


def test_export_writes_header_per_file_and_is_idempotent(spark, small_dir, warehouse):
    for _ in range(3):
        result_df = files.export_joined_csv(spark, small_dir, warehouse.root)
    exported_files = list(Path(warehouse.root).rglob("*.csv"))
    assert {file.parent for file in exported_files} == {
        Path(warehouse.root, "exports", "joined_entries")
    }
    n_records = 0
    for file in exported_files:
        with file.open(newline="") as handle:
            header, *records = csv.reader(handle)
        assert header == result_df.columns
        n_records += len(records)
    assert n_records == result_df.count() == Archive(spark, small_dir).joined().count()


def test_type_inference_scans_files_once(spark, small_dir):
    assert (
        physical_plan(files.infer_entry_file_types(spark, small_dir)).count("FileScan")
        == 1
    )


def test_load_reads_each_file_once(spark, small_dir, monkeypatch):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    landing_df = scan_table(spark, small_dir, "entry_files")
    instrumented_df = landing_df.mapInArrow(count_rows, landing_df.schema)
    monkeypatch.setattr(files, "scan_table", lambda *_: instrumented_df)
    files.load_entry_files(spark, small_dir).collect()
    assert n_read.value == landing_df.count()


def test_ingests_csv_directory_into_clean_table(spark, tmp_path, warehouse):
    record = ",".join(map(str, make_entry().values()))
    landing_files = {
        "entries/first one+é%.csv": f"header\r{record}\rbroken",
        "entries/again.csv": f"header\r\n{record}\r\n",
        "regions/a.csv": "noc,region,notes\rNOR,Earliest,\rNOR,Early,x\rNOR,Early,y",
        "regions/b.csv": 'noc,region,notes\rNOR,Late,z\rNOR,"North, Far",\r,Nowhere,',
    }
    for name, content in landing_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    dir_kwargs = {
        "data_dir": "unused",
        "warehouse_dir": warehouse.root,
        "csv_dir": str(tmp_path),
    }

    assert files.load_region_files(spark, **dir_kwargs).count() == 6
    clean_df = files.ingest_csv_deliveries(spark, **dir_kwargs, earlier_lists=False)
    selected_df = clean_df.select("id", "age", "region", "notes", "country", "medal")
    assert to_tuples(selected_df) == [(1, 24, "North, Far", None, None, None)]
    assert to_tuples(spark.table("updated_regions")) == [("NOR", "North, Far", None)]
    rejected_df = spark.table("delivered_entries_rejected")
    assert to_tuples(rejected_df) == [("first one+é%.csv", 2, "bad_width", "broken")]
    with pytest.raises(FileNotFoundError):
        files.load_entry_files(spark, "unused", csv_dir=str(tmp_path / "entries"))
