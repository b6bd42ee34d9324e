"""Test the CLI end to end, from argument parsing to printed output."""

import pytest

from lendscope.cli import main
from tests.tiny import write_export


@pytest.fixture
def run(spark, capsys):
    def run_and_capture(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_and_capture


def test_lists_runs_and_stores_queries(run, awkward_dir, tmp_path):
    assert "top_titles " in run("list")
    output = run("query", "row_count", "--data", awkward_dir, "--out", tmp_path)
    assert "3002" in output
    assert run("show", tmp_path / "row_count") == output


@pytest.mark.parametrize("command", [["ingest"], ["stream", "exports", "--data"]])
def test_ingested_exports_are_queryable(run, tmp_path, command):
    write_export(tmp_path / "in")
    run(*command, tmp_path / "in", "--out", tmp_path / "data")
    statement = "SELECT sum(checkout_count) FROM library WHERE MaterialType = :code"
    assert "1356" in run(
        "sql",
        statement,
        "--data",
        tmp_path / "data",
        "--parameters",
        '{"code": "BOOK"}',
    )
    assert "2.37" in run("query", "uncataloged_share", "--data", tmp_path / "data")


def test_download_merge_requires_ids_for_ordering(run, tmp_path):
    old_paths = write_export(tmp_path / "old")
    new_paths = write_export(tmp_path / "new")
    with pytest.raises(SystemExit, match="order of the downloads is unknown"):
        run("downloads", "merge", *old_paths, *new_paths, "--out", tmp_path / "out")
    output = run(
        "downloads",
        "merge",
        f"1={tmp_path}/old",
        f"2={tmp_path}/new",
        "--out",
        tmp_path / "out",
    )
    assert "superseded_lines" in output


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("report trends", "E-Book"),
        ("quarantine", "field_count"),
        ("schema", "CheckoutMonth"),
    ],
)
def test_commands_on_exports_print_expected_output(run, tmp_path, command, expected):
    assert expected in run(
        *command.split(), *write_export(tmp_path / "in"), "--out", tmp_path / "out"
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("summarize reports", "published"),
        ("validate", "fault_counts"),
        ("publish", "csv"),
        ("warehouse", "facts"),
        ("correct trends", "format_trends"),
        ("model format-forecast", "scores"),
        ("stream alerts", "series_progress"),
        ("stream format-mix", "format_mix"),
    ],
)
def test_commands_on_data_dir_write_expected_table(
    run, awkward_dir, tmp_path, command, table
):
    run(*command.split(), "--data", awkward_dir, "--out", tmp_path)
    assert list((tmp_path / table).glob("write=*"))


def test_strict_validation_exits_on_failed_check(run, awkward_dir, tmp_path):
    with pytest.raises(SystemExit, match="counts are unreadable"):
        run("validate", "--strict", "--data", awkward_dir, "--out", tmp_path)
