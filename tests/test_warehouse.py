from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from rostrum.session import run_concurrently
from rostrum.sources.checkpoints import CHECKPOINT_SETTING, get_checkpoint_dir
from rostrum.sources.warehouse import FORMATS, Warehouse
from tests.support import assert_same_rows, make_df, to_tuples


def ids(table):
    return sorted(value for (value,) in to_tuples(table.read()))


def make_failing_df(spark):
    id_or_error = when(col("id") < 999, col("id")).otherwise(
        raise_error("simulated stop")
    )
    return spark.range(0, 1_000, 1, 4).select(id_or_error.alias("id"))


def test_read_returns_latest_replace_and_subsequent_appends(spark, warehouse):
    table = warehouse.table("numbers")
    assert table.append(spark.range(9)) == 9
    assert table.replace(spark.range(2)) == 2
    assert table.append(spark.range(5, 6)) == 1
    assert ids(table) == ids(warehouse.table("numbers")) == [0, 1, 5]


def test_compaction_preserves_rows_and_last_batch_id(spark, warehouse):
    table = warehouse.table("numbers")
    for batch_id in range(3):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    for _ in range(2):
        assert table.compact() == 3
    assert len(table.folders()) == len(table.superseded_folders()) == 1
    assert ids(table) == [0, 1, 2]
    assert table.has_batch(2) and not table.has_batch(3)


def test_table_can_be_overwritten_from_its_own_snapshot(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id * 10 AS id"))
    assert ids(table) == [0, 10, 20]
    assert snapshot_df.count() == 3


def test_empty_table_preserves_schema(spark, warehouse):
    assert warehouse.table("nothing").replace(spark.range(5).filter("id < 0")) == 0
    assert warehouse.table("nothing").read().dtypes == [("id", "bigint")]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="simulated stop"):
        getattr(table, write)(make_failing_df(spark))
    assert ids(table) == [0, 1, 2]


def test_uncommitted_files_from_killed_job_are_ignored(spark, warehouse):
    table = warehouse.table("numbers")
    uncommitted_dir = Path(table.path, "00000001-replace-killed")
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("half a file")
    assert not table.exists() and warehouse.table_names() == []
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    assert ids(table) == [0, 1]


def test_cleanup_removes_only_versions_from_current_run(spark, warehouse):
    table = warehouse.table("numbers")
    spark.range(1).write.parquet(f"{table.path}/00000001-replace-earlier")
    (earlier_run_dir,) = table.folders()
    for row_count in (2, 3, 4, 5):
        (previous_version_dir,) = table.folders()
        warehouse.materialize(spark.range(row_count), "numbers")
    assert table.superseded_folders() == [earlier_run_dir, previous_version_dir]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.materialize(spark.range(1), "numbers")
    with pytest.raises(ValueError, match="do not match"):
        warehouse.table("numbers").append(spark.range(1).selectExpr("string(id) AS id"))


@pytest.mark.parametrize("format", FORMATS)
def test_catalog_table_reflects_every_write(spark, warehouse, format):
    def make_numbers_df(*values):
        return make_df(
            spark, [(n, f' "{n}",\n') for n in values], "id bigint, text string"
        )

    assert_same_rows(
        warehouse.materialize(make_numbers_df(1), "numbers", format),
        to_tuples(make_numbers_df(1)),
    )
    assert_same_rows(spark.table("numbers"), to_tuples(make_numbers_df(1)))
    table = warehouse.table("numbers", format)
    table.replace(make_numbers_df(2))
    assert_same_rows(spark.table("numbers"), to_tuples(make_numbers_df(2)))
    table.append(make_numbers_df(3))
    assert_same_rows(
        spark.sql("SELECT * FROM numbers"), to_tuples(make_numbers_df(2, 3))
    )
    assert all(
        file.endswith(format) for file in warehouse.table("numbers").read().inputFiles()
    )


def test_publish_registers_existing_tables_in_new_database(spark, warehouse):
    warehouse.materialize(spark.range(4), "four_numbers")
    warehouse.export(spark.range(4), "four_numbers")
    assert warehouse.table_names() == ["four_numbers"]
    Warehouse(spark, warehouse.root, "later_run").publish()
    assert to_tuples(spark.sql("SELECT sum(id) FROM later_run.four_numbers")) == [(6,)]


def test_materialize_does_not_overwrite_unrelated_catalog_table(spark, warehouse):
    spark.range(2).write.saveAsTable("not_ours")
    with pytest.raises(ValueError, match="another table"):
        warehouse.materialize(spark.range(1), "not_ours")
    assert spark.table("not_ours").count() == 2


def test_export_archives_files_from_earlier_run(spark, warehouse):
    exports_root = Path(warehouse.root, "exports")
    (exports_root / "numbers").mkdir(parents=True)
    (exports_root / "numbers" / "earlier.csv").write_text("id\n7\n")
    assert_same_rows(warehouse.export(spark.range(2), "numbers"), [(0,), (1,)])
    assert len(list(exports_root.glob("_superseded/numbers-*/earlier.csv"))) == 1


def test_repeated_export_removes_only_its_own_files(spark, warehouse):
    export_dir = Path(warehouse.root, "exports", "numbers")
    warehouse.export(spark.range(3), "numbers")
    original_inode = export_dir.stat().st_ino
    assert_same_rows(warehouse.export(spark.range(1), "numbers"), [(0,)])
    assert (
        export_dir.stat().st_ino == original_inode
        and (export_dir / "_SUCCESS").exists()
    )

    (export_dir / "added.csv").write_text("id\n7\n")
    assert_same_rows(warehouse.export(spark.range(1), "numbers"), [(0,)])
    assert len(list(export_dir.parent.glob("_superseded/numbers-*/added.csv"))) == 1


def test_default_warehouse_root_is_unique_and_under_checkpoint_dir(spark):
    first, second = Warehouse(spark), Warehouse(spark)
    assert first.root != second.root
    assert Path(first.root).parent == Path(spark.conf.get(CHECKPOINT_SETTING))


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: 1) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
