"""Streaming jobs produce the same table regardless of batching, restarts and replays."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from rostrum.jobs import updates
from rostrum.sources.tables import stream_table
from rostrum.sources.warehouse import Table
from rostrum.streaming import live_tables
from tests import awkward
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    make_entry,
    make_message,
    write_tables,
)

STREAMS = [
    (updates.stream_clean_entries, "entry_feed"),
    (updates.stream_current_entries, "entry_feed"),
    (updates.stream_daily_feed_quality, "entry_feed"),
    (updates.stream_medals_by_team, "athlete_events"),
]


def run_current_entries_stream(spark, data_dir, messages, table):
    add_file(data_dir, "entry_feed", messages)
    feed_df = stream_table(spark, str(data_dir), "entry_feed")
    live_tables.follow_current_entries(feed_df, table).awaitTermination()


@pytest.mark.parametrize(("job", "source"), STREAMS)
def test_stream_recovers_from_failures_before_and_after_write(
    spark, tmp_path, warehouse, job, source
):
    tables = awkward.tables()
    source_rows = tables[source]
    data_dir = write_tables(tmp_path, **{**tables, source: source_rows[0::3]})
    original_save = Table._save

    def fail_after_save(table, df, folder):
        original_save(table, df, folder)
        raise InterruptedError("simulated stop")

    def fail_before_save(table, df, folder):
        df.count()
        raise InterruptedError("simulated stop")

    for offset, failing_save in enumerate([fail_after_save, fail_before_save], 1):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Table, "_save", failing_save)
            with pytest.raises(StreamingQueryException, match="simulated stop"):
                job(spark, data_dir, warehouse.root)
        add_file(tmp_path, source, source_rows[offset::3])

    assert_matches_sql(job(spark, data_dir, warehouse.root), job, data_dir)
    assert_matches_sql(job(spark, data_dir, warehouse.root), job, data_dir)


@pytest.mark.parametrize(("job", "source"), STREAMS)
def test_stream_without_input_files_returns_empty_table(
    spark, tmp_path, empty_dir, job, source
):
    (tmp_path / f"{source}.parquet").mkdir()
    for lookup in ("noc_regions", "host_cities"):
        add_file(tmp_path, lookup, [])
    assert_matches_sql(job(spark, str(tmp_path)), job, empty_dir)


@pytest.mark.parametrize("compact", [False, True], ids=["as written", "compacted"])
def test_late_messages_do_not_override_newer_upserts_or_deletes(
    spark, tmp_path, warehouse, compact
):
    table = warehouse.table("current")
    batches = [
        (
            [make_message(n, "add", day=5, id=n) for n in (1, 2, 3)],
            [(1, 1), (2, 2), (3, 3)],
        ),
        (
            [
                make_message(4, "withdraw", day=6, id=1),
                make_message(5, "withdraw", day=5, id=2),
            ],
            [(3, 3)],
        ),
        (
            [
                make_message(6, "correct", day=4, id=3),
                make_message(7, "correct", day=None, id=4),
            ],
            [(3, 3), (7, 4)],
        ),
        (
            [make_message(8, "add", day=2, id=1), make_message(9, "add", day=9, id=2)],
            [(3, 3), (7, 4), (9, 2)],
        ),
        ([make_message(10 + n, "withdraw", day=20, id=n) for n in (2, 3, 4)], []),
    ]
    for messages, expected_rows in batches:
        run_current_entries_stream(spark, tmp_path, messages, table)
        if compact:
            warehouse.table("current").compact()
        for current_df in (warehouse.table("current").read(), spark.table("current")):
            assert_same_rows(current_df.select("message_id", "id"), expected_rows)


def test_batch_rewrites_only_affected_edition_partitions(spark, tmp_path, warehouse):
    table = warehouse.table("current")
    editions = enumerate(["1901 Summer", "2001 Summer", "2025 Summer"])
    run_current_entries_stream(
        spark,
        tmp_path,
        [make_message(n, "add", games=games) for n, games in editions],
        table,
    )
    folders_before = set(table.folders())
    run_current_entries_stream(
        spark, tmp_path, [make_message(3, "withdraw", games="2001 Summer")], table
    )
    run_current_entries_stream(
        spark, tmp_path, [make_message(4, "correct", games="2025 Summer")], table
    )
    assert (len(folders_before), len(folders_before & set(table.folders()))) == (3, 1)
    assert_same_rows(spark.sql("SELECT message_id FROM current"), [(0,), (4,)])
    assert (
        spark.table("current").columns
        == table.read().columns
        == ["message_id", *make_entry()]
    )


def test_stream_processes_file_with_old_modification_time(spark, tmp_path, warehouse):
    job = updates.stream_medals_by_team
    data_dir = write_tables(tmp_path, athlete_events=[make_entry(id=1)])
    job(spark, data_dir, warehouse.root)
    os.utime(add_file(tmp_path, "athlete_events", [make_entry(id=2)]), (1, 1))
    assert job(spark, data_dir, warehouse.root).first().n_entries == 2


def test_running_stream_processes_new_files_without_changing_spark_conf(
    spark, tmp_path, warehouse
):
    table = warehouse.table("standings")
    conf_before = spark.conf.getAll
    add_file(tmp_path, "athlete_events", [make_entry(medal="Gold")] * 2)
    entries_df = stream_table(spark, str(tmp_path), "athlete_events", files_per_batch=1)
    query = live_tables.stream_team_standings(
        entries_df, table, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        add_file(
            tmp_path,
            "athlete_events",
            [make_entry(medal="Gold"), make_entry(id=2, medal="gold")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(table.read(), [("Northland", 2, 1, 0, 0, 2)])
    assert spark.conf.getAll == conf_before
