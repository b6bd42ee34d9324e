"""Tests for reading export files and persisting results."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from lendscope.session import session_settings
from lendscope.sources.export_files import ExportFileError
from lendscope.sources.exports import list_export_files, read_exports, with_line_numbers
from lendscope.sources.scratch import materialize, scratch_path, scratch_scope
from lendscope.sources.stored import (
    RETAINED_VERSIONS,
    OPEN_FILES_PER_TASK,
    OPEN_FILES_SETTING,
    StoredTable,
    read_stored_table,
)
from lendscope.sources.views import register_view, run_sql
from tests.support import assert_rows, make_df
from tests.tiny import SAMPLE_ROWS


def write_files(folder, contents_by_name):
    for name, text in contents_by_name.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(text)
    return [str(folder / name) for name in contents_by_name]


def read_numbered_lines(spark, paths):
    return with_line_numbers(materialize(read_exports(spark, paths).lines, "lines"))


def read_lines_with_headers(spark, paths):
    lines_df, headers_df = read_exports(spark, paths)
    return (
        lines_df.join(headers_df, "export_id")
        .filter("line_text != header_text")
        .select("header_text", "line_text")
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = ["Title", *(f"line {number}" * (number % 4) for number in range(1, 3001))]
    (tmp_path / "export_7_aa").write_text("\n".join(lines) + "\n")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_rows(
            read_numbered_lines(spark, str(tmp_path)),
            [(7, "export_7_aa", *line) for line in enumerate(lines, 1)],
        )
        assert_rows(read_exports(spark, str(tmp_path)).headers, [(7, "Title")])


def test_reads_gzip_file_with_crlf_and_bom(spark, tmp_path):
    (tmp_path / "a b+c%_aa.csv.gz").write_bytes(
        gzip.compress("\ufeffTitle\r\nx\ry\r\n\r\nlast".encode())
    )
    lines_df = read_numbered_lines(spark, str(tmp_path)).drop("export_id")
    assert_rows(
        lines_df,
        [
            ("a b+c%_aa.csv.gz", *line)
            for line in enumerate(["Title", "x\ry", "", "last"], 1)
        ],
    )


def test_groups_files_into_exports_by_folder_filename_and_header(spark, tmp_path):
    files = {
        **{
            "x/part_aa": "Title\na",
            "x/part_zaaa": "b",
            "y/part_aa": "ISBN\nc",
            "x/cut_00": "Creator",
            "x/cut_01": "d",
        },
        **{
            "x/branch_ne.csv": "Checkouts,CheckoutYear\n1,2020",
            "x/branch_sw.csv": "CheckoutYear,Checkouts\n2020,2",
        },
        **{
            "x/export_11": "Subjects\ne",
            "x/export_12_aa": "Publisher",
            "y/export_12_ab": "f",
            "x/empty_aa": "",
        },
    }
    expected = [
        ("Title", "a"),
        ("Title", "b"),
        ("ISBN", "c"),
        ("Creator", "d"),
        ("Subjects", "e"),
        ("Publisher", "f"),
    ]
    expected_branches = [
        ("Checkouts,CheckoutYear", "1,2020"),
        ("CheckoutYear,Checkouts", "2020,2"),
    ]
    assert_rows(
        read_lines_with_headers(spark, write_files(tmp_path, files)),
        expected + expected_branches,
    )


def test_duplicate_file_is_skipped_and_listed_as_copy(spark, tmp_path):
    write_files(
        tmp_path, {"a [1]/export_1_aa": "Title\na", "b/export_1_aa": "Title\na"}
    )
    assert_rows(read_lines_with_headers(spark, f"{tmp_path}/*"), [("Title", "a")])
    duplicates = (
        list_export_files(spark, f"{tmp_path}/*")
        .filter("copy_of IS NOT NULL")
        .collect()
    )
    assert [Path(duplicate.path).parent.name for duplicate in duplicates] == ["b"]


def test_same_filename_with_different_content_requires_distinct_export_ids(
    spark, tmp_path
):
    old_path, new_path = write_files(
        tmp_path, {"2024/export_1_aa": "Title\na", "2025/export_1_aa": "Title\nb"}
    )
    with pytest.raises(ExportFileError, match="one name but other lines"):
        read_exports(spark, [old_path, new_path])
    lines_df = read_numbered_lines(spark, {2024: old_path, 2025: [new_path]}).filter(
        "line_no = 2"
    )
    assert_rows(lines_df.select("export_id", "line_text"), [(2024, "a"), (2025, "b")])


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({"part_ab": "BOOK,2020"}, "no header"),
        ({"export_1_aa": "Title,ISBN", "export_1_ab": "ISBN,Title"}, "another header"),
    ],
)
def test_rejects_missing_or_mismatched_headers(spark, tmp_path, files, message):
    with pytest.raises(ExportFileError, match=message):
        read_exports(spark, write_files(tmp_path, files))


def test_folder_without_exports_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_exports(spark, str(tmp_path))


def test_csv_files_and_archives_cannot_be_mixed(spark):
    with pytest.raises(ValueError, match="either"):
        read_exports(spark, ["part_aa", "lines.parquet"])


def test_empty_list_parameter_matches_no_rows(spark):
    register_view(make_df(spark, SAMPLE_ROWS))
    statement = "SELECT count_if(MaterialType IN (:codes)), count_if(MaterialType NOT IN (:codes)) FROM library"
    assert_rows(run_sql(spark, statement, {"codes": []}), [(0, 18)])


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    (previous_run_dir,) = (
        StoredTable(spark, str(tmp_path)).overwrite(spark.range(1)).current_folders()
    )
    table = StoredTable(spark, str(tmp_path))
    for row_count in range(RETAINED_VERSIONS + 3):
        table.overwrite(spark.range(0, row_count, 1, 1))
    assert table.read().count() == RETAINED_VERSIONS + 2
    assert [
        len(list(tmp_path.glob(pattern))) for pattern in ("write=*", "commit-*")
    ] == [RETAINED_VERSIONS + 1] * 2
    assert Path(previous_run_dir).exists() and (tmp_path / "notes.txt").exists()


def test_overwrite_partitions_replaces_only_matching_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["year"])
    table.overwrite(
        make_df(spark, [(2019, "a"), (2020, "b")], "year int, value string")
    )
    snapshot_df = table.read()
    table.overwrite_partitions(
        make_df(spark, [(2020, "c"), (None, "d")], "year int, value string"), tag=7
    )

    assert_rows(
        read_stored_table(spark, str(tmp_path)), [(2019, "a"), (2020, "c"), (None, "d")]
    )
    assert_rows(snapshot_df, [(2019, "a"), (2020, "b")])
    assert (table.tag(), table.unused_folders()) == (7, [])
    assert_rows(
        table.overwrite(table.read().filter("year = 2019")).read(), [(2019, "a")]
    )
    assert len(table.unused_folders()) == 2


@pytest.mark.parametrize("chosen", [{}, {OPEN_FILES_SETTING: "2"}])
def test_writes_more_partitions_than_open_file_limit_and_preserves_session_config(
    spark, tmp_path, chosen
):
    num_partitions = 3 * OPEN_FILES_PER_TASK
    df = spark.range(0, 200, 1, 1).withColumn("part", col("id") % num_partitions)
    with session_settings(spark, chosen):
        table = StoredTable(spark, str(tmp_path), partition_by=["part"]).overwrite(df)
        assert spark.conf.get(OPEN_FILES_SETTING, None) == chosen.get(
            OPEN_FILES_SETTING
        )
    assert_rows(
        table.read(), [(row_id, row_id % num_partitions) for row_id in range(200)]
    )
    assert len(list(tmp_path.glob("write=*/part=*/*.parquet"))) == num_partitions


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).overwrite(spark.range(2))
    with pytest.raises(PySparkException):
        table.overwrite(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert_rows(table.read(), [(0,), (1,)])


def test_overwrite_partitions_rejects_mismatched_partition_columns(spark, tmp_path):
    df = make_df(spark, [(2019, "a")], "year int, value string")
    table = StoredTable(spark, str(tmp_path), partition_by=["year"]).overwrite(df)
    with pytest.raises(FileExistsError):
        StoredTable(spark, str(tmp_path), partition_by=["value"]).overwrite_partitions(
            df
        )
    assert_rows(table.read(), [(2019, "a")])


def test_read_raises_until_table_is_created(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/new")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create(spark.range(1).schema).read().collect() == []


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope():
        assert materialize(outer_df, "passing").count() == 3
        assert list(checkpoint_dir.glob("*/passing-*"))
    assert not list(checkpoint_dir.glob("*/passing-*"))
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")
