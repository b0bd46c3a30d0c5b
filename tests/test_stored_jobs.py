"""Tests for job side effects (tables, views and logs) and idempotency."""

import logging

import pytest

from rostrum.catalogue import get_reference_sql
from rostrum.jobs import audits, build, exploration, extracts, profiling, updates
from rostrum.plans import analyses, upkeep
from rostrum.plans.archive import Archive
from rostrum.sources.warehouse import Table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_entry,
    make_message,
    read_rows,
    run_sql,
    to_tuples,
    write_tables,
)


@pytest.fixture
def log(caplog):
    caplog.set_level(logging.INFO, "rostrum")
    return caplog


def get_expected_row_count(job, data_dir):
    return len(run_sql(data_dir, get_reference_sql(job)))


def test_build_writes_every_stage_when_rerun_after_interruption(
    spark, awkward_dir, warehouse, log
):
    original_replace = Table.replace

    def fail_on_distinct_stage(table, df):
        if table.name == upkeep.DISTINCT:
            raise InterruptedError
        return original_replace(table, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_on_distinct_stage)
        build.build_clean_entries(spark, awkward_dir, warehouse.root)
    build.build_clean_entries(spark, awkward_dir, warehouse.root)

    reference_jobs = {
        upkeep.HOST_COUNTRIES: build.build_host_countries,
        upkeep.JOINED: build.build_joined_entries,
        upkeep.CONFORMED: extracts.cleared_entries,
        upkeep.CLEAN: build.build_clean_entries,
    }
    for name, job in reference_jobs.items():
        assert_matches_sql(warehouse.table(name).read(), job, awkward_dir)
    assert (
        warehouse.table(upkeep.DISTINCT)
        .read()
        .filter("'NA' IN (medal, region)")
        .isEmpty()
    )
    row_counts = {
        name: get_expected_row_count(job, awkward_dir)
        for name, job in reference_jobs.items()
    }
    assert log.records[-1].args == row_counts | {
        upkeep.DISTINCT: row_counts[upkeep.CLEAN]
    }
    assert (
        f"{row_counts[upkeep.HOST_COUNTRIES]} rows of struct<city:string,country:string>"
        in log.text
    )


def test_clear_stored_sentinels_is_idempotent(spark, awkward_dir, warehouse):
    table = warehouse.table(upkeep.CONFORMED)
    table.replace(Archive(spark, awkward_dir).conformed())
    assert all(upkeep.clear_stored_sentinels(table).values())
    folders = table.folders()
    assert upkeep.clear_stored_sentinels(table) == {"medal": 0, "region": 0}
    assert table.folders() == folders
    assert_matches_sql(table.read(), extracts.cleared_entries, awkward_dir)


def test_clean_entries_are_evenly_repartitioned_and_registered_as_view(
    spark, small_dir, log
):
    partitions = build.repartition_clean_entries(spark, small_dir).collect()
    total_rows = get_expected_row_count(build.build_clean_entries, small_dir)
    assert sorted(row.partition_id for row in partitions) == [0, 1, 2, 3]
    assert sum(row.n_rows for row in partitions) == total_rows
    assert all(
        row.total_rows == total_rows and 0.24 < row.n_rows / total_rows < 0.26
        for row in partitions
    )
    assert "spread over 4" in log.text
    assert_matches_sql(
        spark.table(build.REPARTITIONED_VIEW), build.build_clean_entries, small_dir
    )


def test_entry_partition_sizes_sum_to_input_row_count(spark, small_dir):
    partitions = profiling.entry_partition_sizes(spark, small_dir).collect()
    assert sum(row.n_rows for row in partitions) == len(read_rows(small_dir))


def test_entries_per_event_matches_between_table_and_view(spark, awkward_dir):
    table_counts = to_tuples(
        exploration.entries_per_event(spark, awkward_dir, view=None)
    )
    exploration.entries_per_event(spark, awkward_dir, view="events_under_test")
    assert_same_rows(
        analyses.entries_per_event(spark.table("events_under_test")), table_counts
    )


def test_valid_and_quarantined_entries_reconcile_with_input(
    spark, awkward_dir, warehouse, log
):
    quarantined_rows = to_tuples(
        audits.validate_entries(spark, awkward_dir, warehouse.root)
    )
    valid_rows = to_tuples(warehouse.table("valid_entries").read())
    raw_rows = [tuple(row.values()) for row in read_rows(awkward_dir)]
    assert_same_rows(valid_rows + [row[:-1] for row in quarantined_rows], raw_rows)

    (failure_counts,) = [
        record.args for record in log.records if "per rule" in record.msg
    ]
    assert list(failure_counts) == [
        "id",
        "sex",
        "measure",
        "games",
        "medal",
        "noc",
        "city",
    ]
    for rule, count in failure_counts.items():
        assert count == sum(rule in row[-1].split(",") for row in quarantined_rows) > 0


def test_late_entries_are_appended_once_without_a_rewrite(
    spark, awkward_dir, warehouse, log
):
    job = updates.append_late_entries
    for _ in range(2):
        result_df = job(spark, awkward_dir, warehouse.root)
    assert_matches_sql(result_df, job, awkward_dir)
    n_before = get_expected_row_count(build.build_distinct_entries, awkward_dir)
    n_late = get_expected_row_count(job, awkward_dir) - n_before
    assert [record.args[0] for record in log.records if "inserted" in record.msg] == [
        n_late,
        0,
    ]
    assert warehouse.table("distinct_entries_to_date").superseded_folders() == []


def test_merge_entry_corrections_is_idempotent(spark, awkward_dir, warehouse):
    for _ in range(2):
        result_df = updates.merge_entry_corrections(spark, awkward_dir, warehouse.root)
    assert_matches_sql(result_df, updates.merge_entry_corrections, awkward_dir)

    invalid_messages = [
        tuple(row.values())
        for row in read_rows(awkward_dir, "entry_feed")
        if row["change_kind"] not in ("add", "correct", "withdraw")
        or None in (row["id"], row["games"], row["event"])
    ]
    assert_same_rows(warehouse.table("unusable_messages").read(), invalid_messages)


def test_entries_with_name_hash_collision_remain_distinct(spark, tmp_path):
    # These synthetic names are crafted to collide under XXH64 with any seed.
    padding = "x" * 24
    name_a = f"U9z99Z99{padding}9999W9y6{padding}"
    name_b = f"9lATaEqi{padding}99999Z9z{padding}"
    feed = [make_message(1, "add", name=name_a), make_message(2, "add", name=name_b)]
    late_entry_dir = write_tables(
        tmp_path / "late", athlete_events=[make_entry(name=name_a)], entry_feed=feed
    )
    assert_same_rows(
        updates.append_late_entries(spark, late_entry_dir).select("name"),
        [(name_a,), (name_b,)],
    )

    both_names_dir = write_tables(
        tmp_path / "both",
        athlete_events=[make_entry(name=name_a), make_entry(name=name_b)],
    )
    assert to_tuples(exploration.entries_per_event(spark, both_names_dir)) == [
        ("Rowing Single", 2)
    ]
    assert updates.stream_medals_by_team(spark, both_names_dir).first().n_entries == 2
    assert audits.conflicting_entries(spark, both_names_dir).first().n_versions == 2
    assert audits.find_duplicates(spark, both_names_dir).isEmpty()


def test_catalog_report_describes_all_eight_tables(spark, awkward_dir, warehouse):
    stages = (
        upkeep.HOST_COUNTRIES,
        upkeep.JOINED,
        upkeep.CONFORMED,
        upkeep.DISTINCT,
        upkeep.CLEAN,
    )
    queries = {
        name: f"FROM {name}"
        for name in ("athlete_events", "noc_regions", "host_cities")
    }
    queries |= {
        name: get_reference_sql(getattr(build, f"build_{name}")) for name in stages
    }
    expected = []
    for name, sql in queries.items():
        table = run_sql(awkward_dir, sql)
        for position, field in enumerate(table.schema, 1):
            values = table[field.name].to_pylist()
            data_type = {"int32": "int", "int64": "bigint"}.get(
                str(field.type), str(field.type)
            )
            is_nullified = name in stages[2:4] and field.name in ("medal", "region")
            null_counts = values.count(None), values.count(
                None
            ) + is_nullified * values.count("NA")
            expected.append(
                (name, field.name, position, data_type, len(values), *null_counts)
            )

    assert len(expected) == 100
    csv_report_df = build.build_sql_catalog(
        spark, awkward_dir, warehouse.root, "games", "csv"
    )
    assert_same_rows(
        [row[:4] for row in to_tuples(csv_report_df)], [row[:4] for row in expected]
    )
    assert_same_rows(
        build.build_sql_catalog(spark, awkward_dir, warehouse.root, "games"), expected
    )
    catalog_tables = (
        spark.sql("SHOW TABLES IN games").filter("NOT isTemporary").collect()
    )
    assert {row.tableName for row in catalog_tables} == set(queries)
    conformed_df = spark.table("games.conformed_entries")
    assert_matches_sql(conformed_df, extracts.cleared_entries, awkward_dir)
