"""Test merging and diffing repeated downloads, and incremental warehouse loads."""

import pytest

from lendscope.jobs import downloads
from lendscope.jobs.support import DataCheckError
from lendscope.jobs.warehouse import ITEM_COLUMNS, Warehouse
from lendscope.sources.stored import read_stored_table
from lendscope.sources.tables import read_checkouts
from tests.support import (
    assert_rows,
    query_reference_rows,
    make_df,
    stop_before,
    collect_tuples,
)
from tests.tiny import SAMPLE_ROWS

# Synthetic downloads. The second has a malformed line, and the third has no January data.
DOWNLOADS = {
    1: "Title,CheckoutYear,CheckoutMonth,Checkouts\nOtter,2020,1,5\nHeron,2020,1,2\n,2020,2,1\n",
    2: (
        'Checkouts,Shelf,CheckoutMonth,CheckoutYear,"Title"\n'
        '3,a,1,2020,"Otter"\n3,b,1,2020,Otter\nbroken\nx,c,1,2020,Wren\n'
    ),
    3: "Title,CheckoutYear,CheckoutMonth,Checkouts\n,2020,2,4\n",
}


@pytest.fixture
def files(tmp_path):
    for export_id, text in DOWNLOADS.items():
        (tmp_path / f"export_{export_id}_aa").write_text(text)
    return {export_id: f"{tmp_path}/export_{export_id}_aa" for export_id in DOWNLOADS}


def test_merge_handles_out_of_order_duplicate_and_interrupted_loads(
    spark, files, tmp_path
):
    output_dir = f"{tmp_path}/out"
    downloads.consolidate_downloads(spark, files[2], output_dir)
    with stop_before("checkouts"):
        downloads.consolidate_downloads(spark, [files[1], files[3]], output_dir)
    downloads.consolidate_downloads(spark, [files[1], files[3]], output_dir)
    merged = downloads.consolidate_downloads(spark, files[2], output_dir)

    assert_rows(
        merged.records().select(
            "export_id",
            "line_no",
            "title",
            "checkout_count",
            "extra_columns.Shelf",
            "first_export_id",
        ),
        [
            (1, 3, "Heron", 2, None, 1),
            (2, 2, "Otter", 3, "a", 1),
            (2, 3, "Otter", 3, "b", 1),
            (2, 5, "Wren", None, "c", 2),
            (3, 2, None, 4, None, 1),
        ],
    )
    assert_rows(
        merged.ledger().drop("file_name"),
        [(1, 4, 1, 1, 2, 0), (2, 5, 1, 3, 0, 1), (3, 2, 1, 1, 0, 0)],
    )
    assert_rows(
        merged.quarantine(), [(2, "export_2_aa", 4, "field_count", 1, "broken")]
    )


def test_diffs_each_month_against_previous_download_containing_it(
    spark, files, tmp_path
):
    changes_df = downloads.log_download_changes(
        spark, list(files.values()), f"{tmp_path}/out"
    )
    assert_rows(
        changes_df.drop("checkout_year", "material_type"),
        [
            (2, 1, 1, "Otter", "changed", 5, 6),
            (2, 1, 1, "Heron", "removed", 2, None),
            (2, 1, 1, "Wren", "added", None, 0),
            (3, 1, 2, None, "changed", 1, 4),
        ],
    )
    assert_rows(
        read_stored_table(spark, f"{tmp_path}/out/rejected_lines"),
        [(1, 4, 0), (2, 5, 1), (3, 2, 0)],
    )


def test_incremental_loads_preserve_item_ids_and_all_rows(
    spark, awkward_dir, as_if_large, tmp_path
):
    checkouts = read_checkouts(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    initial_items = collect_tuples(
        warehouse.load(checkouts.filter("checkout_month <=> 12")).items()
    )
    for _ in range(2):
        warehouse.load(checkouts.filter("NOT checkout_month <=> 12"), load_id=2)

    items = collect_tuples(warehouse.items())
    assert set(initial_items) < set(items) and sorted(
        item[0] for item in items
    ) == list(range(1, len(items) + 1))
    assert_rows(warehouse.checkouts(), collect_tuples(checkouts))
    aggregates = (
        "count(*), coalesce(sum(n), 0)::BIGINT, min(checkout_year), max(checkout_year)"
    )
    expected = query_reference_rows(
        f"SELECT {', '.join(ITEM_COLUMNS)}, {aggregates} FROM counted GROUP BY ALL",
        awkward_dir,
    )
    assert_rows(warehouse.item_summary().drop("item_id"), expected)


def test_load_fails_reconciliation_when_fact_row_is_missing(
    spark, tmp_path, monkeypatch
):
    original_facts = Warehouse.facts
    monkeypatch.setattr(
        Warehouse,
        "facts",
        lambda warehouse: original_facts(warehouse).filter("checkout_year != 2004"),
    )
    with pytest.raises(DataCheckError, match="do not give back"):
        Warehouse(spark, str(tmp_path)).load(make_df(spark, SAMPLE_ROWS))
