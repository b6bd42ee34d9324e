"""Tests that streaming jobs match their batch definitions regardless of micro-batch boundaries, stops and restarts."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lendscope.session import session_settings
from lendscope.sources.exports import stream_export_files
from lendscope.sources.tables import (
    CORE_COLUMNS,
    read_checkouts,
    read_table,
    stream_table,
)
from lendscope.streaming import alerts, dashboards, exports, feed, revisions
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    add_part_file,
    assert_matches_definition,
    assert_rows,
    make_df,
    stop_before,
)
from tests.tiny import SAMPLE_ROWS, write_export

READERS = {
    "stream_feed_append": feed.read_messages,
    "stream_feed_health": feed.read_feed_health,
    "stream_format_mix": dashboards.read_format_mix,
    "stream_top_titles": dashboards.read_top_titles,
    "stream_watchlist_alerts": alerts.read_alerts,
    "stream_revision_state": revisions.read_revision_state,
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        Path(output_dir).glob("*.checkpoint/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", READERS)
def test_micro_batches_match_batch_definition_after_crash_recovery(
    spark, awkward_dir, tmp_path, name
):
    landing_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    history_df = read_checkouts(spark, awkward_dir)
    rules_df = read_table(spark, awkward_dir, "title_watchlist")
    start_query = {
        "stream_feed_append": lambda stream: feed.start_feed_append(stream, output_dir),
        "stream_feed_health": lambda stream: feed.start_feed_health(stream, output_dir),
        "stream_format_mix": lambda stream: dashboards.start_format_mix(
            stream, history_df, output_dir
        ),
        "stream_top_titles": lambda stream: dashboards.start_top_titles(
            stream, output_dir
        ),
        "stream_watchlist_alerts": lambda stream: alerts.start_watchlist_alerts(
            stream, rules_df, output_dir
        ),
        "stream_revision_state": lambda stream: revisions.start_revision_state(
            stream, output_dir, fold_every=2
        ),
    }[name]
    table_name = (
        "checkout_revisions" if name == "stream_revision_state" else "checkout_feed"
    )
    rows = generate_edge_case_tables()[table_name]

    def ingest_parts(*part_indices):
        for part_index in part_indices:
            add_part_file(landing_dir, table_name, rows[part_index::5])
        start_query(
            stream_table(spark, landing_dir, table_name, files_per_batch=1)
        ).awaitTermination()

    ingest_parts(3, 1)
    delete_last_commit(output_dir)
    ingest_parts(4, 0, 2)
    assert_matches_definition(READERS[name](spark, output_dir), name, awkward_dir)


def test_late_message_backdates_alert_in_running_query(spark, tmp_path):
    def publish(message_id, day, count):
        message = (
            message_id,
            datetime(2026, 2, day),
            "Desk",
            "BOOK",
            2026,
            1,
            count,
            "Otter",
        )
        add_part_file(tmp_path, "checkout_feed", [message])

    publish(1, 10, "19")
    rules_df = make_df(spark, [(1, "otters", "equals", "Otter")], "title_watchlist")
    output_dir = f"{tmp_path}/out"
    query = alerts.start_watchlist_alerts(
        stream_table(spark, str(tmp_path), "checkout_feed"),
        rules_df,
        output_dir,
        "1 second",
    )
    try:
        query.processAllAvailable()
        assert_rows(alerts.read_alerts(spark, output_dir), [])
        for message_id, day, alert_day, total in [(2, 20, 20, 20), (3, 5, 10, 21)]:
            publish(message_id, day, "1")
            query.processAllAvailable()
            assert_rows(
                alerts.read_alerts(spark, output_dir),
                [("otters", 2026, 1, datetime(2026, 2, alert_day), total)],
            )
    finally:
        query.stop()


def test_csv_files_are_loaded_exactly_once_and_consistent_with_ledger(spark, tmp_path):
    first_file, second_file, third_file = map(
        Path, write_export(tmp_path / "download", name="export_9")
    )
    landing_dir = tmp_path / "landing"
    output_dir = f"{tmp_path}/out"
    load = exports.IncrementalExportLoad(spark, output_dir)

    def ingest_files(day, *files, extra_text=""):
        (landing_dir / day).mkdir(parents=True)
        for file in files:
            (landing_dir / day / file.name).write_text(file.read_text() + extra_text)
        exports.start_export_load(
            stream_export_files(spark, f"{landing_dir}/*"), output_dir, compact_every=2
        ).awaitTermination()

    ingest_files("monday", first_file)
    with stop_before("ledger"):
        ingest_files("tuesday", second_file, extra_text="too,few\n")
    assert (
        load.records().count(),
        read_checkouts(spark, output_dir).count(),
        load.ledger().count(),
    ) == (3, 3, 1)

    ingest_files("wednesday", third_file, first_file)
    delete_last_commit(output_dir)
    ingest_files("thursday")
    assert_rows(load.records().select(*CORE_COLUMNS), SAMPLE_ROWS)
    assert_rows(
        load.quarantine(), [(9, "export_9_ab", 12, "field_count", 2, "too,few")]
    )
    assert_rows(
        load.ledger().drop("export_id"),
        [
            ("export_9_aa", 4, 1, 3, 0, 1509),
            ("export_9_ab", 12, 0, 11, 1, 2607),
            ("export_9_ac", 4, 0, 4, 0, 105),
        ],
    )
    assert sorted(load.table.partitions()) == ["1", "2"]
    with pytest.raises(StreamingQueryException, match="one name but other lines"):
        ingest_files("friday", third_file, extra_text="BOOK,2020,1,1,Late\n")


def test_starting_job_preserves_session_config(spark, empty_dir, tmp_path):
    original_conf = spark.conf.getAll
    feed.start_feed_append(
        stream_table(spark, empty_dir, "checkout_feed"), str(tmp_path)
    ).awaitTermination()
    assert spark.conf.getAll == original_conf
