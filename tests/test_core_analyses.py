"""Test the analyses used by the three standard reports on small, hand-checkable datasets."""

import pytest
from pyspark.errors import SparkRuntimeException

from lendscope.domain import YearRange
from lendscope.plans import (
    format_history,
    format_mix,
    format_totals,
    overview,
    rankings,
    seasonality,
    uncataloged,
)
from lendscope.sources.views import register_view, run_sql
from tests.support import assert_rows, make_df, collect_tuples
from tests.tiny import CHRISTMAS_TITLE, PUMPKIN_TITLE, SAMPLE_ROWS


@pytest.fixture(scope="module")
def tiny(spark):
    return make_df(spark, SAMPLE_ROWS)


def test_overview(tiny):
    assert collect_tuples(overview.describe_schema(tiny))[:2] == [
        (1, "material_type", "string"),
        (2, "checkout_year", "int"),
    ]
    assert collect_tuples(overview.table_overview(tiny)) == [(18, 2004, 2026, 10)]
    assert collect_tuples(overview.checkout_range(tiny)) == [("1,200", "9", 7, 1200)]
    assert collect_tuples(overview.years_covered(tiny)) == [
        (2005, 3, 5),
        (2006, 3, 4),
        (2025, 3, 1),
    ]


def test_top_titles_rank_nulls_and_break_ties_by_title(tiny):
    assert collect_tuples(rankings.top_titles(tiny)) == [
        (1, CHRISTMAS_TITLE, 1209),
        (2, None, 60),
        (3, "<Unknown Title>", 30),
        (4, "Uncatalogued leaflet", 30),
        (5, PUMPKIN_TITLE, 20),
    ]
    assert collect_tuples(rankings.top_titles(tiny, "EBOOK", k=3)) == [
        (1, "River Atlas", 1997),
        (2, "Empty Count", None),
    ]


def test_other_bucket_is_ranked_by_its_total(tiny):
    assert collect_tuples(format_totals.material_totals_folded(tiny)) == [
        ("EBOOK", 1997, "1,997", 1),
        ("BOOK", 1356, "1,356", 2),
        ("VIDEODISC", 700, "700", 3),
        ("OTHER", 75, "75", 4),
        ("SOUNDDISC", 50, "50", 5),
        ("MAGAZINE", 40, "40", 6),
        ("SONG", 2, "2", 7),
        ("VIDEOCASS", 1, "1", 8),
        ("AUDIOBOOK", 0, "0", 9),
    ]


def test_other_bucket_is_included_when_empty(spark):
    totals_df = format_totals.material_totals_folded(
        make_df(spark, [("BOOK", 2010, 1, "4"), ("SONG", 2010, 1, None)])
    )
    assert collect_tuples(totals_df) == [
        ("BOOK", 4, "4", 1),
        ("OTHER", 0, "0", 2),
        ("SONG", None, None, 3),
    ]


def test_totals_do_not_overflow_int32(spark):
    df = make_df(spark, [("BOOK", 2010, 1, "2,147,483,647")] * 3)
    assert collect_tuples(format_totals.material_totals(df)) == [
        ("BOOK", 3 * (2**31 - 1))
    ]


def test_uncataloged_share(spark, tiny):
    assert collect_tuples(uncataloged.uncataloged_share(tiny)) == [(100, 4221, 2.37)]
    rounding_tie_df = make_df(
        spark, [("BOOK", 2010, 1, "1", "Uncataloged"), ("BOOK", 2010, 1, "799", None)]
    )
    assert collect_tuples(uncataloged.uncataloged_share(rounding_tie_df)) == [
        (1, 800, 0.13)
    ]
    zero_total_df = make_df(
        spark, [("BOOK", 2010, 1, "1", "Uncataloged"), ("BOOK", 2010, 1, "-1", "Other")]
    )
    assert collect_tuples(uncataloged.uncataloged_share(zero_total_df)) == [
        (1, 0, None)
    ]


@pytest.mark.parametrize(
    "analysis", [seasonality.title_seasonality, seasonality.title_seasonality_sql]
)
def test_seasonality_aggregates_months_across_years(tiny, analysis):
    assert collect_tuples(analysis(tiny)) == [
        ("christmas", 11, 9),
        ("christmas", 12, 1500),
        ("halloween", 10, 420),
    ]


@pytest.mark.parametrize(
    "analysis", [seasonality.title_seasonality, seasonality.title_seasonality_sql]
)
def test_phrases_are_matched_literally(spark, analysis):
    df = make_df(
        spark,
        [
            ("KIT", 2010, 1, "1", "100% \"pure\" 'x_y'"),
            ("KIT", 2010, 2, "5", "1000 pure xzy"),
        ],
    )
    phrases = {"percent": "100%", "quotes": "\" '", "underscore": "x_y"}
    assert collect_tuples(analysis(df, phrases=phrases, formats=["KIT"])) == [
        (series, 1, 1) for series in phrases
    ]


def test_match_counts_include_phrases_with_no_matches(tiny):
    assert_rows(
        seasonality.title_match_counts(tiny), [("christmas", 3), ("halloween", 2)]
    )
    assert_rows(seasonality.title_match_counts(tiny, {"none": "Easter"}), [("none", 0)])


def test_sql_view_exposes_csv_column_names(spark, tiny):
    register_view(tiny)
    statement = "SELECT CheckoutYear, max(Checkouts) FROM library WHERE MaterialType = :code GROUP BY 1 ORDER BY 1"
    assert collect_tuples(run_sql(spark, statement, {"code": "VIDEODISC"})) == [
        (2005, "400"),
        (2006, "300"),
    ]


def test_yearly_totals_are_sorted_and_bounds_are_inclusive(tiny):
    assert collect_tuples(format_mix.material_by_year(tiny)) == [
        *[
            (2005, "BOOK", 1246),
            (2005, "Other", 40),
            (2005, "SOUNDDISC", 50),
            (2005, "VIDEODISC", 400),
        ],
        *[
            (2006, "BOOK", 30),
            (2006, "EBOOK", None),
            (2006, "Other", 75),
            (2006, "VIDEODISC", 300),
        ],
        *[
            (2025, "AUDIOBOOK", 0),
            (2025, "EBOOK", 1997),
            (2025, "SONG", 2),
            (2025, "VIDEOCASS", 1),
        ],
    ]


def test_groups_and_year_range_are_configurable(tiny):
    totals_df = format_mix.material_by_month(
        tiny, keep=["KIT"], years=YearRange(2006, 2006)
    )
    assert collect_tuples(totals_df) == [
        (1, "KIT", 70),
        (1, "Other", 30),
        (3, "Other", 5),
        (4, "Other", None),
        (12, "Other", 300),
    ]


def test_yearly_share_threshold_is_inclusive(tiny):
    shares_df = format_mix.material_share_by_year(tiny).select(
        "checkout_year", "display_label", "share_label"
    )
    assert collect_tuples(shares_df) == [
        *[
            (2005, "Book", "71.8%"),
            (2005, "Other", "2.3%"),
            (2005, "CD", "2.9%"),
            (2005, "DVD", "23.0%"),
        ],
        *[(2006, "Book", "7.4%"), (2006, "Other", "18.5%"), (2006, "DVD", "74.1%")],
        *[(2025, "E-Book", "99.9%"), (2025, "Song", "0.1%")],
    ]


def test_monthly_shares_skip_months_without_a_total(tiny):
    shares_df = format_mix.material_share_by_month(tiny)
    assert [row.checkout_month for row in shares_df.collect()] == [
        1,
        1,
        3,
        6,
        6,
        10,
        11,
        12,
        12,
        12,
    ]
    assert collect_tuples(shares_df)[-1] == (
        12,
        "VIDEODISC",
        300,
        "DVD",
        19.3,
        "19.3%",
        "December (2005-2024)",
    )


def test_shares_are_renormalized_after_filtering(spark):
    df = make_df(
        spark,
        [
            ("BOOK", 2010, 1, "9,973"),
            *[(code, 2010, 1, "9") for code in ("EBOOK", "SONG", "KIT")],
        ],
    )
    assert collect_tuples(format_mix.material_share_by_year(df)) == [
        (2010, "BOOK", 9973, "Book", 100.0, "100.0%")
    ]


def test_change_points_break_ties_by_earliest_month(spark):
    months = [(2010 + index // 12, index % 12 + 1) for index in range(40)]
    df = make_df(
        spark,
        [
            (code, *month, count)
            for month in months
            for code, count in (("BOOK", "1"), ("SONG", "6"))
        ],
    )
    assert [
        str(row.break_month)
        for row in format_history.format_change_points(df).collect()
    ] == ["2011-01-01"] * 2


def test_single_year_and_format_has_no_slope_or_dependence(spark):
    df = make_df(spark, [("BOOK", 2010, 1, "3")])
    assert_rows(
        format_history.format_rise_and_fall(df),
        [("BOOK", 2010, 2010, 2010, 1.0, None, None)],
    )
    assert_rows(
        format_mix.format_mix_dependence(df),
        [(grain, 3, 0.0, 0, None) for grain in ("year", "month")],
    )


@pytest.mark.parametrize(
    "analysis",
    [
        rankings.top_titles,
        uncataloged.uncataloged_share,
        format_totals.material_totals,
        seasonality.title_seasonality,
        seasonality.title_seasonality_sql,
        format_mix.material_by_year,
        format_mix.material_by_month,
        format_mix.material_share_by_year,
        format_mix.material_share_by_month,
    ],
)
def test_strict_mode_matches_default_but_raises_on_invalid_count(spark, tiny, analysis):
    assert_rows(analysis(tiny, strict=True), collect_tuples(analysis(tiny)))
    with pytest.raises(SparkRuntimeException, match="Unreadable checkout count: 'n/a'"):
        analysis(
            make_df(spark, [*SAMPLE_ROWS, ("BOOK", 2010, 1, "n/a", CHRISTMAS_TITLE)]),
            strict=True,
        ).collect()


@pytest.mark.parametrize(
    "analysis",
    [
        rankings.top_titles,
        seasonality.title_seasonality_sql,
        format_mix.monthly_mix_sql,
    ],
)
def test_strict_mode_ignores_filtered_out_rows(spark, tmp_path, analysis):
    make_df(spark, [*SAMPLE_ROWS, ("KIT", 1999, 1, "n/a", "Unused")]).write.parquet(
        f"{tmp_path}/rows"
    )
    assert analysis(spark.read.parquet(f"{tmp_path}/rows"), strict=True).collect()
