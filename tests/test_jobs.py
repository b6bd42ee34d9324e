"""End-to-end tests for the batch jobs, from input files to stored tables, including reruns and interruptions."""

import csv
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from lendscope.domain import HOLIDAY_FORMATS, HOLIDAY_PHRASES
from lendscope.jobs import corrections, ingest, publish, refresh, reports, validation
from lendscope.jobs.support import DataCheckError
from lendscope.operators.multiline import classify_multiline_records
from lendscope.plans.seasonality import SEASONALITY_STATEMENT
from lendscope.session import session_settings
from lendscope.sources.exports import read_exports
from lendscope.sources.stored import StoredTable, read_stored_table
from lendscope.sources.tables import (
    CORE_COLUMNS,
    CSV_NAMES,
    read_checkouts,
    read_table,
    table_path,
)
from lendscope.sources.views import run_sql
from tests.event_log import recorded_work
from tests.support import (
    add_part_file,
    assert_matches_definition,
    assert_rows,
    make_df,
    stop_before,
    collect_tuples,
    write_tables,
)
from tests.tiny import CHRISTMAS_TITLE, SAMPLE_ROWS, write_export

# Synthetic export with one example of each kind of malformed line.
MALFORMED_CSV = """Title,Shelf,Checkouts,Creator,Shelf
"Two,
""quoted"" lines",7a,"1,204",,8b

too,few
Boxed 7" and 12" discs,,1,,
Plain, ,n/a,"Lee, Ann",
"breaks off,,1
never closed,,1,,
"""


@pytest.mark.parametrize("repeat_header", [False, True])
def test_load_is_idempotent(spark, tmp_path, repeat_header):
    files = write_export(tmp_path / "in", repeat_header=repeat_header)
    for _ in range(2):
        load = ingest.load_exports(spark, files, f"{tmp_path}/out")
    assert_rows(load.records().select(*CORE_COLUMNS), SAMPLE_ROWS)
    assert load.quarantine().count() == 0


def test_single_line_load_accounts_for_every_line(spark, tmp_path):
    (tmp_path / "export_1_aa").write_text(MALFORMED_CSV)
    load = ingest.load_exports(spark, f"{tmp_path}/export_1_aa", f"{tmp_path}/out")
    assert_rows(
        load.records().select(
            "line_no",
            "title",
            "creator",
            "checkouts",
            "checkout_count",
            "extra_columns",
        ),
        [
            (7, "Plain", "Lee, Ann", "n/a", None, {"Shelf": " "}),
            (9, "never closed", None, "1", 1, {"Shelf": None}),
        ],
    )
    expected_reasons = [
        (4, "blank", None),
        (5, "field_count", 2),
        *((line, "quoting", None) for line in (2, 3, 6, 8)),
    ]
    assert_rows(
        load.quarantine().select("line_no", "reason", "field_count"), expected_reasons
    )
    assert_rows(load.ledger(), [(1, "export_1_aa", 9, 1, 2, 6, 1)])
    quarantine_df = ingest.quarantine_exports(
        spark, f"{tmp_path}/export_1_aa", f"{tmp_path}/out"
    )
    assert_rows(quarantine_df, collect_tuples(load.quarantine()))


def test_multiline_load_recovers_records_and_quarantines_malformed_lines(
    spark, tmp_path
):
    (tmp_path / "export_1_aa").write_text(MALFORMED_CSV)
    load = ingest.load_exports(
        spark, f"{tmp_path}/export_1_aa", f"{tmp_path}/out", multiline=True
    )
    records = load.records().select("line_no", "line_count", "title")
    assert_rows(records, [(2, 2, 'Two,\n"quoted" lines'), (7, 1, "Plain")])
    assert sorted(row.line_no for row in load.quarantine().collect()) == [4, 5, 6, 8, 9]
    assert_rows(load.ledger(), [(1, "export_1_aa", 9, 1, 3, 5, 1204)])


def test_multiline_records_can_span_blocks(spark, awkward_dir):
    exports = read_exports(spark, table_path(awkward_dir, "export_lines"))
    columns = [
        "export_id",
        "file_name",
        "line_no",
        "line_count",
        "line_text",
        "outcome",
    ]
    small_blocks_df = classify_multiline_records(*exports, lines_per_block=3).select(
        columns
    )
    assert_rows(
        small_blocks_df,
        collect_tuples(classify_multiline_records(*exports).select(columns)),
    )


def test_multiline_records_can_span_input_splits_and_are_written_once(
    spark, event_dir, tmp_path
):
    titles = [f"Title\nnumber\n{i}" for i in range(1000)]
    (tmp_path / "export_1_aa").write_text(
        "Title,Checkouts\n" + "".join(f'"{title}",1\n' for title in titles)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        with recorded_work(spark, event_dir) as metrics:
            load = ingest.load_exports(
                spark, f"{tmp_path}/export_1_aa", f"{tmp_path}/out", multiline=True
            )
    expected = [(2 + 3 * i, 3, title) for i, title in enumerate(titles)]
    assert_rows(load.records().select("line_no", "line_count", "title"), expected)
    assert metrics.records("Written") < 3001 + 1001 + 100


def test_quarantine_fails_reconciliation_when_a_line_is_dropped(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "part").write_text(MALFORMED_CSV)
    monkeypatch.setattr(
        ingest, "store", lambda lines, _path: lines.filter("line_no != 5")
    )
    with pytest.raises(DataCheckError, match="do not add up"):
        ingest.quarantine_exports(spark, f"{tmp_path}/part", f"{tmp_path}/out")


def test_profile_report_writes_sections_and_overwrites_on_rerun(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    reports.basic_profile_report(
        spark, write_export(tmp_path / "old", SAMPLE_ROWS * 2), output_dir
    )
    stats_df = reports.basic_profile_report(
        spark, write_export(tmp_path / "new"), output_dir
    )

    assert {
        ("overview", "rows", 18),
        ("uncataloged", "basis_points", 237),
        ("formats", None, 5),
    } < set(collect_tuples(stats_df))
    assert_rows(
        read_stored_table(spark, f"{output_dir}/book_range"), [("1,200", "9", 7, 1200)]
    )
    column_types = dict(
        collect_tuples(
            read_stored_table(spark, f"{output_dir}/columns").drop("position")
        )
    )
    assert (column_types["checkouts"], column_types["checkout_year"]) == (
        "string",
        "int",
    )


@pytest.mark.parametrize(
    ("job", "copies"),
    [
        (ingest.load_exports, 1),
        (ingest.quarantine_exports, 0),
        (reports.raw_schema_report, 0),
        (reports.basic_profile_report, 0),
        (reports.holiday_seasonality_report, 0),
        (reports.format_trends_report, 0),
    ],
)
def test_jobs_scan_csv_once_without_writing_intermediate_copies(
    spark, event_dir, tmp_path, job, copies
):
    files = write_export(tmp_path / "in", SAMPLE_ROWS + SAMPLE_ROWS[-8:] * 2500)
    with recorded_work(spark, event_dir) as metrics:
        job(spark, files, f"{tmp_path}/out")
    assert 20_000 < metrics.records("Read") < 21_000
    assert metrics.records("Written") < copies * 20_000 + 500


def test_schema_report_merges_different_export_schemas(spark, tmp_path):
    (tmp_path / "export_1_aa").write_text("Checkouts,Shelf,,Shelf\n1,2,x,y\n3,,x,y\n")
    (tmp_path / "export_2_aa").write_text(
        'Weight,"Checkouts",Shelf\n1.5,"1,204",9999999999\n'
    )
    merged_schema_df = reports.raw_schema_report(
        spark, f"{tmp_path}/export_*", f"{tmp_path}/schema"
    )
    assert collect_tuples(merged_schema_df) == [
        ("Checkouts", 1, "string", 2, 0, True),
        ("Shelf", 2, "bigint", 2, 1, True),
        ("Weight", 3, "double", 1, 2, False),
    ]
    export_columns = collect_tuples(
        read_stored_table(spark, f"{tmp_path}/schema/export_columns")
    )
    assert {
        (1, 1, "Checkouts", "int", 0),
        (1, 4, "Shelf", "string", 0),
        (2, 2, "Checkouts", "string", 0),
    } < set(export_columns)
    reports.basic_profile_report(
        spark, f"{tmp_path}/export_*", f"{tmp_path}/profile", export_columns=True
    )
    assert_rows(
        read_stored_table(spark, f"{tmp_path}/profile/export_columns"), export_columns
    )


def test_refresh_scans_checkouts_three_times(spark, event_dir, sample_dir, tmp_path):
    with recorded_work(spark, event_dir) as metrics:
        refresh.refresh_summaries(read_checkouts(spark, sample_dir), str(tmp_path))
    assert sum("title_checkouts.parquet" in node for node in metrics.plan_nodes()) == 3


def test_seasonality_report_lists_empty_series_and_matches_sql(spark, tmp_path):
    files_without_october = write_export(
        tmp_path / "in", [row for row in SAMPLE_ROWS if row[2] != 10]
    )
    result = reports.holiday_seasonality_report(
        spark, files_without_october, f"{tmp_path}/out"
    )

    assert collect_tuples(result) == [
        ("christmas", 11, 9, 3),
        ("christmas", 12, 1500, 3),
    ]
    assert_rows(
        read_stored_table(spark, f"{tmp_path}/out/series_rows"),
        [("christmas", 3), ("halloween", 0)],
    )
    sql_df = run_sql(
        spark,
        SEASONALITY_STATEMENT,
        {"phrases": HOLIDAY_PHRASES, "formats": HOLIDAY_FORMATS},
    )
    assert collect_tuples(sql_df) == collect_tuples(
        read_stored_table(spark, f"{tmp_path}/out/monthly_totals")
    )


def test_trends_report_writes_sorted_tables_and_registers_view(spark, tmp_path):
    reports.format_trends_report(
        spark, write_export(tmp_path / "in"), f"{tmp_path}/out"
    )

    by_year = collect_tuples(
        read_stored_table(spark, f"{tmp_path}/out/by_year").select(
            "period", "material_group", "share_pct"
        )
    )
    assert by_year[-4:] == [
        (2025, "AUDIOBOOK", None),
        (2025, "EBOOK", 99.9),
        (2025, "SONG", 0.1),
        (2025, "VIDEOCASS", None),
    ]
    assert by_year == sorted(by_year, key=lambda row: row[:2])
    assert_rows(read_stored_table(spark, f"{tmp_path}/out/years_found"), [(3,)])
    assert spark.sql("SELECT count(*) FROM library").first()[0] == 18


@pytest.mark.parametrize(
    "report",
    [
        reports.basic_profile_report,
        reports.holiday_seasonality_report,
        reports.format_trends_report,
    ],
)
def test_strict_report_fails_before_writing(spark, tmp_path, report):
    files = write_export(
        tmp_path / "in", [*SAMPLE_ROWS, ("BOOK", 2010, 1, "12.5", CHRISTMAS_TITLE)]
    )
    with pytest.raises(PySparkException, match="Unreadable checkout count"):
        report(spark, files, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


def test_interrupted_refresh_publishes_nothing_and_resumes(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in data", title_checkouts=SAMPLE_ROWS)
    output_dir = f"{tmp_path}/out"
    refresh.refresh_summaries(read_checkouts(spark, input_dir), output_dir)
    add_part_file(input_dir, "title_checkouts", [("MAP", 2010, 1, "1,000")])
    with stop_before("holidays"):
        refresh.refresh_summaries(read_checkouts(spark, input_dir), output_dir)
    assert refresh.read_summary(spark, output_dir, "formats").count() == 10

    committed_folders = StoredTable(
        spark, f"{output_dir}/runs/2/formats"
    ).current_folders()
    stats_df = refresh.refresh_summaries(read_checkouts(spark, input_dir), output_dir)
    assert (
        StoredTable(spark, f"{output_dir}/runs/2/formats").current_folders()
        == committed_folders
    )
    assert refresh.read_summary(spark, output_dir, "formats").count() == 11
    trend_stats = [("by_year", 13, 5141), ("by_month", 13, 5141)]
    assert_rows(
        stats_df,
        [
            ("formats", 11, 5221),
            ("book_titles", 6, 1356),
            ("holidays", 3, 1929),
            *trend_stats,
        ],
    )


def test_resumed_refresh_recomputes_summaries_when_input_changes(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", title_checkouts=SAMPLE_ROWS)
    output_dir = f"{tmp_path}/out"
    with stop_before("by_month"):
        refresh.refresh_summaries(read_checkouts(spark, input_dir), output_dir)
    add_part_file(input_dir, "title_checkouts", [("MAP", 2010, 1, "1,000")])
    assert ("formats", 11, 5221) in collect_tuples(
        refresh.refresh_summaries(read_checkouts(spark, input_dir), output_dir)
    )


def test_refresh_with_mismatched_totals_is_not_published(spark, tmp_path, monkeypatch):
    by_month = refresh.ROLLUPS["by_month"]
    monkeypatch.setitem(
        refresh.ROLLUPS,
        "by_month",
        lambda df: by_month(df).filter("checkout_month != 12"),
    )
    with pytest.raises(DataCheckError):
        refresh.refresh_summaries(make_df(spark, SAMPLE_ROWS), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        refresh.read_summary(spark, str(tmp_path), "formats")


def test_published_csv_round_trips_through_spark_and_python_readers(spark, tmp_path):
    rng = random.Random(3)

    # Synthetic values built from characters that CSV writers and readers often mishandle.
    def make_random_text():
        return "".join(
            rng.choices(
                '"",,\\\n\r\t #a\'é\U0001f319\ufeff\x85\x00', k=rng.randrange(6)
            )
        )

    rows = [
        (
            make_random_text(),
            rng.choice([None, -1]),
            13,
            *(make_random_text() for _ in range(9)),
        )
        for _ in range(1500)
    ] + [(None,) * 12]
    publish.publish_csv(make_df(spark, SAMPLE_ROWS), str(tmp_path))
    folder = publish.publish_csv(make_df(spark, rows), str(tmp_path))

    expected = [tuple(value or None for value in row) for row in rows]
    assert_rows(publish.read_published_csv(spark, str(tmp_path)), expected)
    files = list(tmp_path.glob("csv/*/*.csv"))
    records = []
    assert {file.parent for file in files} == {Path(folder)} and list(
        tmp_path.glob("csv/_replaced/*/*.csv")
    )
    for file in files:
        with file.open(encoding="utf-8", newline="") as handle:
            header, *file_records = csv.reader(handle, strict=True)
        assert header == list(CSV_NAMES.values())
        records += file_records
    assert len(files) > 1
    assert sorted(records) == sorted(
        [str(value or "") for value in row] for row in rows
    )


def test_require_readable_counts_uses_latest_check_result(spark, tmp_path):
    validation.check_counts(
        make_df(spark, [*SAMPLE_ROWS, ("BOOK", 2010, 1, "n/a")]), str(tmp_path)
    )
    with pytest.raises(DataCheckError, match="1 counts are unreadable"):
        validation.require_readable_counts(spark, str(tmp_path))
    validation.check_counts(make_df(spark, SAMPLE_ROWS), str(tmp_path))
    validation.require_readable_counts(spark, str(tmp_path))


def test_validation_preserves_all_rows_and_counts_failures_per_rule(spark, tmp_path):
    result = validation.validate_rows(make_df(spark, SAMPLE_ROWS), str(tmp_path))
    assert (result.accepted().count(), result.quarantine().count()) == (14, 4)
    assert ("1,200", 1200) in collect_tuples(
        result.accepted().select("checkouts", "checkout_count")
    )
    assert_rows(
        result.fault_counts.read(),
        [("format", 1), ("year", 2), ("month", 0), ("count", 1), ("title", 1)],
    )


def test_validation_peak_memory_does_not_grow_with_rows_per_task(
    spark, event_dir, tmp_path
):
    def measure_peak_memory(copies):
        input_dir = write_tables(
            tmp_path / f"in-{copies}", title_checkouts=SAMPLE_ROWS * copies
        )
        with recorded_work(spark, event_dir) as metrics:
            result = validation.validate_rows(
                read_checkouts(spark, input_dir), f"{tmp_path}/out-{copies}"
            )
        assert (result.accepted().count(), result.quarantine().count()) == (
            14 * copies,
            4 * copies,
        )
        return metrics.total("peakExecutionMemory")

    assert measure_peak_memory(2000) <= measure_peak_memory(1)


CORRECTION_JOBS = {
    "revision_upsert": (corrections.merge_revisions, "monthly_totals"),
    "restated_format_trends": (corrections.restate_format_trends, "format_trends"),
    "revision_history": (
        lambda _, batch, output_dir: corrections.update_revision_history(
            batch, output_dir
        ),
        "revision_history",
    ),
}


@pytest.mark.parametrize("name", CORRECTION_JOBS)
def test_corrections_handle_late_replayed_and_interrupted_batches(
    spark, awkward_dir, tmp_path, name
):
    job, table = CORRECTION_JOBS[name]
    checkouts = read_checkouts(spark, awkward_dir)
    revisions = read_table(spark, awkward_dir, "checkout_revisions")
    early_batch = revisions.filter("revision_id % 3 = 0")
    late_batch = revisions.filter("revision_id % 3 != 0")

    job(checkouts, early_batch, str(tmp_path))
    rows_before = collect_tuples(read_stored_table(spark, f"{tmp_path}/{table}"))
    with stop_before(table):
        job(checkouts, late_batch, str(tmp_path))
    assert_rows(read_stored_table(spark, f"{tmp_path}/{table}"), rows_before)
    job(checkouts, late_batch, str(tmp_path))
    assert_matches_definition(
        job(checkouts, early_batch, str(tmp_path)), name, awkward_dir
    )


def test_small_merge_writes_only_changed_keys_until_compacted_into_year_partition(
    spark, event_dir, tmp_path
):
    def merge(revision_id, day, kind, count):
        revision = (
            revision_id,
            datetime(2026, 1, day),
            kind,
            "KIT",
            2006,
            1,
            count,
            "Uncataloged Folder or Bag",
        )
        batch = make_df(spark, [revision], "checkout_revisions")
        totals = corrections.merge_revisions(
            make_df(spark, SAMPLE_ROWS), batch, str(tmp_path), fold_every=3
        )
        return (
            collect_tuples(
                totals.filter("material_type = 'KIT'").select(
                    "total_checkouts", "revision_id"
                )
            ),
            totals.count(),
        )

    target_table = StoredTable(spark, f"{tmp_path}/monthly_totals")
    assert merge(1, 5, "upsert", "7") == ([(7, 1)], 18)
    with recorded_work(spark, event_dir) as metrics:
        assert merge(2, 9, "delete", None) == ([], 17)
    assert metrics.records("Written") == 1

    folders_before = set(target_table.current_folders())
    assert merge(3, 6, "upsert", "8") == ([], 17)
    assert [
        Path(folder).name
        for folder in set(target_table.current_folders()) - folders_before
    ] == ["year_partition=2006"]
    assert all(int(partition) > 0 for partition in target_table.partitions())
    assert [merge(4, 7, "upsert", "9"), merge(5, 10, "upsert", "10")] == [
        ([], 17),
        ([(10, 5)], 18),
    ]


@pytest.mark.parametrize("name", ["restated_format_trends", "revision_history"])
def test_corrections_rewrite_only_affected_year_partitions(
    spark, awkward_dir, tmp_path, name
):
    job, table = CORRECTION_JOBS[name]
    checkouts = read_checkouts(spark, awkward_dir)
    revisions = read_table(spark, awkward_dir, "checkout_revisions")
    target_table = StoredTable(spark, f"{tmp_path}/{table}")

    job(checkouts, revisions.filter("NOT checkout_year <=> 2019"), str(tmp_path))
    folders_before = set(target_table.current_folders())
    assert_matches_definition(
        job(checkouts, revisions.filter("checkout_year = 2019"), str(tmp_path)),
        name,
        awkward_dir,
    )
    assert [
        Path(folder).name
        for folder in set(target_table.current_folders()) - folders_before
    ] == ["year_partition=2019"]


def test_revisions_of_unknown_kind_are_quarantined_once(spark, tmp_path):
    batch = make_df(
        spark,
        [(1, None, "review"), (2, None, None), (2, None, None)],
        "checkout_revisions",
    )
    for _ in range(2):
        assert (
            corrections.merge_revisions(
                make_df(spark, SAMPLE_ROWS), batch, str(tmp_path)
            ).count()
            == 18
        )
    assert_rows(
        read_stored_table(spark, f"{tmp_path}/quarantined_revisions").select(
            "revision_id"
        ),
        [(1,), (2,)],
    )
