"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from lendscope.catalog import named_queries
from lendscope.plans import queries

ANALYSIS_QUERIES = [
    name
    for name, query in named_queries().items()
    if query.__module__ == queries.__name__
]

# These queries rescan the table for a small auxiliary result, which is cheaper than carrying it through a shuffle.
EXPECTED_SCAN_COUNTS = {
    "approx_heavy_titles": 2,
    "ebook_print_substitution": 2,
    "format_trend_vintages": 2,
    "holiday_lookalike_titles": 2,
    "title_lifetimes": 2,
    "subject_trends": 3,
}


def get_executed_plan(spark, name, data_dir):
    df = named_queries()[name](spark, data_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Strip the indented "Initial Plan" section that follows each adaptive plan, including those of subqueries.
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1   .*\n?)*", "", plan)


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_analyses_avoid_python_udfs_cross_joins_and_redundant_scans(
    spark, sample_dir, name
):
    plan = get_executed_plan(spark, name, sample_dir)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    assert len(
        re.findall("FileScan.*title_checkouts", plan)
    ) <= EXPECTED_SCAN_COUNTS.get(name, 1)


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        (
            "material_by_year",
            "GreaterThanOrEqual(checkout_year,2005)",
            "material_type checkout_year checkouts",
        ),
        ("top_titles", "EqualTo(material_type,BOOK)", "material_type checkouts title"),
        (
            "title_seasonality",
            "In(material_type",
            "material_type checkout_month checkouts title",
        ),
        (
            "title_seasonality_sql",
            "In(material_type",
            "material_type checkout_month checkouts title",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, name, pushed, columns
):
    scan = re.search(
        r"FileScan parquet \[(.*?)\].*", get_executed_plan(spark, name, sample_dir)
    )
    assert re.findall(r"(\w+)#", scan[1]) == columns.split()
    assert pushed in scan[0]


@pytest.mark.parametrize("name", ["top_titles_by_year_format", "top_creators_by_year"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(spark, name, sample_dir)
    )
