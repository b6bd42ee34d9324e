"""Test that approximate aggregates match the exact results within their error bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg

from lendscope.jobs import summaries
from lendscope.plans import estimates
from lendscope.sources.stored import read_stored_table
from lendscope.sources.tables import read_checkouts
from tests.support import (
    assert_matches_definition,
    assert_rows,
    query_reference_rows,
    make_df,
    collect_tuples,
)


def test_distinct_title_estimates_are_within_error_bounds(spark, data_dir, tmp_path):
    estimated_rows = collect_tuples(
        summaries.store_title_sketches(read_checkouts(spark, data_dir), str(tmp_path))
    )
    exact_rows = query_reference_rows(
        """
        SELECT checkout_year, material_group, count(*), count(DISTINCT title),
               sum(count(DISTINCT title) FILTER (is_new)) OVER (PARTITION BY material_group ORDER BY checkout_year)::INT
        FROM (
            SELECT *, checkout_year = min(checkout_year) OVER (PARTITION BY material_group, title) AS is_new
            FROM counted WHERE checkout_year BETWEEN 2005 AND 2025 AND title IS NOT NULL
        )
        GROUP BY checkout_year, material_group
        """,
        data_dir,
    )
    for estimated, exact in zip(
        sorted(estimated_rows), sorted(exact_rows), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_stored_sketches_merge_at_high_cardinality(spark, tmp_path):
    df = spark.range(300_000).selectExpr(
        "'BOOK' AS material_type",
        "int(2010 + id % 7) AS checkout_year",
        "string(id % 100000) AS title",
    )
    summaries.store_title_sketches(df, str(tmp_path))
    merged_df = read_stored_table(spark, f"{tmp_path}/title_sketches").select(
        hll_sketch_estimate(hll_union_agg("sketch"))
    )
    assert merged_df.first()[0] == pytest.approx(100_000, rel=0.03)


def test_empty_title_is_counted(spark):
    sketches = estimates.title_sketches(
        make_df(spark, [("BOOK", 2010, None, None, "")])
    )
    assert_rows(estimates.distinct_title_estimates(sketches), [(2010, "BOOK", 1, 1, 1)])


def test_count_quantiles_are_within_error_bounds(spark, data_dir):
    statement = "SELECT material_type, list(n ORDER BY n) FROM counted WHERE n IS NOT NULL GROUP BY ALL"
    counts = dict(query_reference_rows(statement, data_dir))
    quantile_rows = estimates.approx_count_quantiles(
        read_checkouts(spark, data_dir).repartition(5)
    ).collect()
    assert len(quantile_rows) == len(counts)
    for row in quantile_rows:
        values = counts[row.material_type]
        n = len(values)
        assert (row.num_rows, row.min_count, row.max_count) == (
            n,
            values[0],
            values[-1],
        )
        for name, q in estimates.QUANTILES.items():
            assert row[name] in {
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - q * n) <= 0.0005 * n + 1
            }


def test_heavy_hitters_are_exact_despite_counter_collisions(spark, sample_dir):
    result_df = estimates.approx_heavy_titles(
        read_checkouts(spark, sample_dir), counters=300
    )
    assert_matches_definition(result_df, "approx_heavy_titles", sample_dir)


def test_sampled_totals_are_within_error_bounds(spark, data_dir, tmp_path):
    result_df = summaries.store_sample(read_checkouts(spark, data_dir), str(tmp_path))
    group_estimates = defaultdict(
        lambda: (0, 0), {row[:2]: row[2:4] for row in collect_tuples(result_df)}
    )
    statement = """
        SELECT checkout_year, material_group, count(*), sum(n)::INT, sum(n * n)::INT FROM dated_loans GROUP BY ALL
    """
    for year, group, row_count, total, sum_of_squares in query_reference_rows(
        statement, data_dir
    ):
        sample_size, estimate = group_estimates[year, group]
        assert abs(sample_size - row_count / 10) <= 1.8 * math.sqrt(row_count)
        assert abs(estimate - total) <= 18 * math.sqrt(sum_of_squares)
    assert (
        sum(size for size, _ in group_estimates.values())
        == read_stored_table(spark, f"{tmp_path}/sample").count()
    )


def test_duplicate_rows_are_sampled_independently(spark):
    sample_df = estimates.sample_loans(
        make_df(spark, [("BOOK", 2010, 1, "3", "Same")] * 5000)
    )
    ((*_, sample_size, estimate, standard_error),) = collect_tuples(
        estimates.estimate_format_totals(sample_df)
    )
    assert 400 < sample_size < 600
    assert (estimate, standard_error) == (
        30 * sample_size,
        pytest.approx(math.sqrt(90 * 9 * sample_size)),
    )
