"""Tests of queries against hand-computed results, using small synthetic inputs with ties, nulls and exact thresholds."""

from datetime import date, datetime

import pytest

from lendscope.catalog import named_queries
from lendscope.sources.tables import CSV_NAMES
from tests.support import assert_rows, write_tables
from tests.tiny import CHRISTMAS_TITLE, PUMPKIN_TITLE


def make_row(title, count=1, year=2020, month=1, code="BOOK", **overrides):
    count = None if count is None else str(count)
    values = {
        "material_type": code,
        "checkout_year": year,
        "checkout_month": month,
        "checkouts": count,
        "title": title,
    }
    return tuple((values | overrides).get(column) for column in CSV_NAMES)


def make_monthly_rows(title, counts, year=2018, **overrides):
    """Build one row per count for consecutive months starting in January, skipping months with a zero count."""
    return [
        make_row(title, count, year + offset // 12, offset % 12 + 1, **overrides)
        for offset, count in enumerate(counts)
        if count
    ]


def lines(export_id, *texts):
    return [
        (export_id, "part_aa", line_no, text) for line_no, text in enumerate(texts, 1)
    ]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name, rows=(), **tables):
        return named_queries()[name](
            spark, write_tables(tmp_path / name, title_checkouts=rows, **tables)
        )

    return run_query


def test_year_range_and_material_count(ask):
    rows = [
        make_row("a", year=205),
        make_row("a", year=9999, code="book"),
        make_row("a", year=None, code=None),
        make_row("a"),
    ]
    assert_rows(ask("year_range", rows), [(205, 9999)])
    assert_rows(ask("material_count", rows), [(3,)])


def test_schema_columns(ask):
    export = lines(
        1, "a,b,c,d,e", '-2147483648,2147483648,"1e3"," 1",', '+7,1,2,3,""', "too,few"
    )
    expected = [
        (1, "a", "int", 0),
        (2, "b", "bigint", 0),
        (3, "c", "double", 0),
        (4, "d", "string", 0),
    ]
    assert_rows(
        ask("schema_columns", export_lines=export).drop("export_id"),
        [*expected, (5, "e", "string", 2)],
    )


def test_export_overlap(ask):
    first_export = lines(1, "Title,Checkouts", "a,1000", "a,1000", ",5", "b,2")
    second_export = lines(2, "Checkouts,Title", '"1,000",a', "5,", "3,b")
    assert_rows(
        ask("export_overlap", download_lines=first_export + second_export),
        [(1, 4, 0, 2007, 0), (2, 3, 2, 1008, 1005)],
    )


def test_year_long_closure_reports_twelve_monthly_outages(ask):
    outages_df = ask(
        "lending_outages",
        make_monthly_rows("a", [100] * 12 + [0] * 12 + [100], checkout_type="Desk"),
    )
    assert_rows(
        outages_df,
        [("Desk", date(2019, month, 1), 0, 100.0, 100.0) for month in range(1, 13)],
    )


def test_detects_outages_below_quarter_of_baseline_including_ongoing(ask):
    rows = make_monthly_rows(
        "a", [100] * 12 + [25, 24], checkout_type="Desk"
    ) + make_monthly_rows("a", [10] * 6 + [13] * 6)
    expected_ongoing = [(None, date(2019, month, 1), 0, 11.5, 11.5) for month in (1, 2)]
    assert_rows(
        ask("lending_outages", rows),
        [("Desk", date(2019, 2, 1), 24, 100.0, 76.0), *expected_ongoing],
    )


def test_missing_title_recovery(ask):
    titled_rows = [
        make_row("b", isbn="1"),
        make_row("a", isbn="1"),
        *[make_row("c", isbn="2, 000")] * 3,
        make_row("d", isbn="2"),
    ]
    untitled_rows = [
        make_row("<Unknown Title>", 4, isbn="1"),
        make_row(" ", "n/a", isbn="1,2"),
    ]
    untitled_rows += [make_row("", isbn="9"), make_row(None, isbn="000")]
    recovered_df = ask(
        "missing_title_recovery",
        [*titled_rows, make_row(None, 2, isbn="1")],
        untitled_checkouts=untitled_rows,
    )
    assert_rows(
        recovered_df,
        [("1", 2, 6, "a", 0.5), ("1,2", 1, 0, "c", 0.75), ("9", 1, 1, None, None)],
    )


def test_format_trend_vintages(ask):
    def make_revision(revision_id, month, operation, title, count):
        return (
            revision_id,
            datetime(2026, month, 5),
            operation,
            "BOOK",
            2020,
            1,
            count,
            title,
        )

    revisions = [
        make_revision(2, 1, "upsert", "a", "15"),
        make_revision(1, 1, "upsert", "a", "99"),
    ]
    revisions += [
        make_revision(3, 3, "delete", "a", None),
        make_revision(4, 3, "upsert", None, "2"),
    ]
    revisions += [make_revision(5, 4, "review", "b", "0")]
    vintages_df = ask(
        "format_trend_vintages",
        [make_row("a", 10), make_row("b", 20)],
        checkout_revisions=revisions,
    )
    expected = [(date(2026, 1, 1), 5, 35), (date(2026, 3, 1), -13, 22)]
    assert_rows(
        vintages_df.select("revised_month", "movement", "total_checkouts"), expected
    )


def test_column_profile(ask):
    profile_df = ask(
        "column_profile",
        [
            make_row("b"),
            make_row("b"),
            make_row("Ä🌙"),
            make_row("Ä🌙"),
            make_row(""),
            make_row(None),
        ],
    )
    assert_rows(
        profile_df.filter("column_name IN ('title', 'isbn', 'checkout_year')"),
        [
            ("title", 1, 1, 3, 2, "b", 2),
            ("isbn", 6, 0, 0, None, None, 0),
            ("checkout_year", 0, 0, 1, 4, "2020", 6),
        ],
    )


def test_repeated_key_audit(ask):
    rows = [
        *[make_row(None, 5)] * 3,
        make_row(None, 5, isbn=""),
        make_row("a", "n/a"),
        make_row("a", 2),
        make_row("single"),
    ]
    expected = [
        (None, "BOOK", 2020, 1, 4, 2, 20, 10),
        ("a", "BOOK", 2020, 1, 2, 2, 2, 0),
    ]
    assert_rows(ask("repeated_key_audit", rows), expected)


def test_format_month_gaps(ask):
    rows = [
        make_row("a", None, 2019, 10),
        make_row("a", 1, 2019, 13),
        make_row("a", 0, 2020, 2),
        make_row("a", 1, 2020, 3),
    ]
    rows += [make_row("a", year=year, code=None) for year in (2010, 2020)]
    assert_rows(
        ask("format_month_gaps", rows),
        [("BOOK", date(2019, 11, 1), date(2020, 1, 1), 3)],
    )


def test_uncataloged_trend(ask):
    rows = [
        make_row("<Unknown Title>"),
        make_row("Uncataloged bin", 2),
        make_row("", 3),
        make_row(None, 4),
        make_row("Uncatalogued", 2),
    ]
    assert_rows(
        ask("uncataloged_trend", [*rows, make_row(None, -9)]),
        [(2020, "BOOK", 12, 1, 2, 7, 0.25)],
    )


def test_labelled_format_totals(ask):
    rows = [
        make_row("a", 3),
        make_row("a", 1, code="EBOOK"),
        make_row("a", 2, code="KIT"),
        make_row("a", -2, code=None),
    ]
    material_types = [("BOOK", "Book", "text"), ("EBOOK", None, "text"), ("MAP",)]
    totals_df = ask("labelled_format_totals", rows, material_types=material_types)
    expected_matched = [
        ("BOOK", "Book", "text", 3, 0.75),
        ("EBOOK", "EBOOK", "text", 1, 0.25),
    ]
    assert_rows(
        totals_df,
        [
            *expected_matched,
            ("KIT", "KIT", None, 2, None),
            (None, None, None, -2, None),
        ],
    )


def test_format_year_pivot(ask):
    rows = [
        make_row("a", 5, code="SONG"),
        make_row("a", 5, code=None),
        make_row("a", 4),
        make_row("a", 1, 2021, code="EBOOK"),
    ]
    assert_rows(
        ask("format_year_pivot", rows),
        [
            (2020, 4, 0, 0, 0, 0, 0, 5, 5, 14, "Other", "SONG"),
            (2021, 0, 0, 1, 0, 0, 0, 0, 0, 1, "EBOOK", None),
        ],
    )


def test_publication_age_mix(ask):
    counts_by_publication_year = {
        "c2021.": 1,
        "[2019], c1990": 2,
        "2018": 3,
        "[201-?]": 7,
    }
    rows = [
        *(
            make_row("a", count, publication_year=text)
            for text, count in counts_by_publication_year.items()
        ),
        make_row("a", code="SONG"),
    ]
    assert_rows(
        ask("publication_age_mix", rows),
        [(2020, "BOOK", 13, 7, 3, 1), (2020, "SONG", 1, 1, 0, None)],
    )


def test_format_year_over_year(ask):
    rows = [
        *make_monthly_rows("a", [4, 6, 100], 2019),
        make_row("a", 15),
        make_row("a", 3, month=2, code="SONG"),
    ]
    assert_rows(
        ask("format_year_over_year", rows),
        [(2020, "BOOK", 2, 15, 10, 0.5), (2020, "SONG", 2, 3, 0, None)],
    )


def test_format_rolling_share(ask):
    shares_df = ask(
        "format_rolling_share",
        [
            make_row("a", 3, 2019),
            make_row("a", 1, 2019, code="SONG"),
            make_row("a", 2, month=2),
        ],
    )
    assert shares_df.count() == 28
    assert_rows(
        shares_df.filter(
            "month_start >= '2019-12-01' AND material_group = 'SONG'"
        ).drop("material_group"),
        [
            (date(2019, 12, 1), 0, 1, 0.25, 2),
            (date(2020, 1, 1), 0, 0, None, 1),
            (date(2020, 2, 1), 0, 0, 0.0, 2),
        ],
    )


def test_format_seasonal_index(ask):
    # July's trend (centered moving average) is (2 / 2 + 10 * 9 + 25 + 8 / 2) / 12 = 10.
    assert_rows(
        ask(
            "format_seasonal_index",
            make_monthly_rows("a", [2, *[9] * 5, 25, *[9] * 5, 8]),
        ),
        [("BOOK", 7, 2.5, 1)],
    )


def test_seasonal_title_discovery(ask):
    one_third_share_rows = [
        make_row("third", 2, 2018, 5),
        make_row("third", 2, 2019, 4),
        make_row("third", 2, 2020, 6),
    ]
    flat_rows = [make_row("flat", 1, 2017 + offset, 1 + offset) for offset in range(4)]
    seasonal_df = ask(
        "seasonal_title_discovery",
        [
            *one_third_share_rows,
            *flat_rows,
            make_row("young", 9, 2019),
            make_row("young", 9),
        ],
    )
    assert_rows(seasonal_df, [("third", 4, 1 / 3, 6, 3, 1)])


def test_holiday_lookalike_titles(ask):
    def make_title_rows(title, dec_count, nov_count):
        return [
            make_row(title, dec_count - 1, 2018, 12),
            make_row(title, 1, 2019, 12, "SONG"),
            make_row(title, nov_count, 2020, 11),
        ]

    holiday_rows = [
        *(make_row(CHRISTMAS_TITLE, 5, year, 12) for year in (2018, 2019, 2020)),
        make_row(PUMPKIN_TITLE, month=12, code="SONG"),
    ]
    lookalikes_df = ask(
        "holiday_lookalike_titles",
        holiday_rows + make_title_rows("near", 12, 5) + make_title_rows("far", 4, 3),
    )
    assert_rows(lookalikes_df, [("christmas", "near", 12 / 13, 17)])


def test_watchlist_seasonality_and_format_trends(ask):
    rules = [
        (1, "otters", "contains", "tter"),
        (2, "otters", "prefix", "O", ["BOOK"]),
        (3, "never", "equals", ""),
    ]
    rows = [
        make_row("Otter", 2),
        make_row("Otter", 1),
        make_row("Letters", 1, code=None),
        make_row("Owl", 8, code="SONG"),
        make_row("Owl", "x"),
    ]
    seasonality_df = ask("watchlist_seasonality", rows, title_watchlist=rules)
    expected_zero_months = [
        (name, month, 0, 0, 0) for name in ("otters", "never") for month in range(1, 13)
    ][1:]
    assert_rows(seasonality_df, [("otters", 1, 4, 3, 4), *expected_zero_months])
    trends_df = ask("watchlist_format_trends", rows, title_watchlist=rules)
    assert_rows(
        trends_df,
        [("otters", 2020, "BOOK", 3, 0.75), ("otters", 2020, "Other", 1, 0.25)],
    )


def test_title_word_search(ask):
    rules = [
        (1, "s", None, "Sea otter"),
        (2, "s", "equals", "otter!", ["SONG"]),
        (3, "s", "contains", "?!"),
    ]
    rows = [
        make_row("The Sea otter", 2),
        make_row("OTTER, at sea", 2, code="SONG"),
        make_row("Sea otters", 9),
        make_row("sea-otter", "x"),
    ]
    expected = [
        (1, "OTTER, at sea", 2, 1, False),
        (1, "The Sea otter", 2, 2, True),
        (1, "sea-otter", 0, 3, False),
    ]
    assert_rows(
        ask("title_word_search", rows, title_watchlist=rules),
        [*expected, (2, "OTTER, at sea", 2, 1, False)],
    )


def test_top_titles_by_year_format(ask):
    rows = [
        make_row("z", 5),
        *(make_row(title) for title in "aBcDe"),
        make_row("<Unknown Title>", 50),
        make_row(None, 50),
    ]
    expected = [
        (1, "z", 5, 0.5),
        (2, "B", 1, 0.1),
        (3, "D", 1, 0.1),
        (4, "a", 1, 0.1),
        (5, "c", 1, 0.1),
    ]
    assert_rows(
        ask("top_titles_by_year_format", rows).drop("checkout_year", "material_group"),
        expected,
    )


def test_top_creators_by_year(ask):
    rows = [
        make_row("a", 2, creator="Lee, Ann, 1950-"),
        make_row(None, creator="ANN LEE"),
        make_row("b", 3, creator="Ann Lée"),
    ]
    ranking_df = ask(
        "top_creators_by_year",
        [*rows, make_row("c", 9, creator="1950-"), make_row("c", 9)],
    )
    assert_rows(ranking_df, [(2020, 1, "ann lee", 3, 1), (2020, 2, "ann lée", 3, 1)])


def test_title_pareto_ranking(ask):
    ranking_df = ask(
        "title_pareto_ranking",
        [
            make_row("b", 40),
            make_row("a", 40, None),
            make_row("c", 15),
            make_row("d", 5),
            make_row(None, 9),
        ],
    )
    expected_class_a = [("a", 1, 40, 40, 0.4, "A"), ("b", 2, 40, 80, 0.8, "A")]
    assert_rows(
        ranking_df,
        [*expected_class_a, ("c", 3, 15, 95, 0.95, "B"), ("d", 4, 5, 100, 1.0, "C")],
    )


def test_title_rank_movers(ask):
    top_ranked_rows = [make_row(f"lead {i}", 9, 2019) for i in range(99)]
    rows = [
        *top_ranked_rows,
        make_row("a", 2, 2019),
        make_row("b", 2, 2019),
        make_row("c", 1, 2019),
        make_row("c", 5),
        make_row("new", 5),
        make_row("a"),
    ]
    expected_ties = [(2019, "a", 2, 100, None, None), (2019, "b", 2, 100, None, None)]
    expected_movers = [
        (2020, "c", 5, 1, 102, 101),
        (2020, "new", 5, 1, None, None),
        (2020, "a", 1, 3, 100, 97),
    ]
    assert_rows(
        ask("title_rank_movers", rows).filter("title NOT LIKE 'lead%'"),
        expected_ties + expected_movers,
    )


def test_title_concentration(ask):
    # The six pairwise absolute differences of 1, 2, 3 and 10 sum to 28.
    rows = [
        make_row("a", 1),
        make_row("b", 2),
        make_row("c", 3),
        make_row("d", 10),
        make_row("a", 7, code="SONG"),
        make_row(None, 9),
    ]
    expected = [
        (2020, "BOOK", 4, 16, 2.5, 0.625, 28 / 64),
        (2020, "SONG", 1, 7, 7.0, 1.0, 0.0),
    ]
    assert_rows(ask("title_concentration", rows), expected)


def test_title_lifetimes(ask):
    rows = [
        *make_monthly_rows("a", [0] * 10 + [1, 1, 1, 0, 0, 2]),
        make_row("b", 1, 2019, 9),
        make_row(None, 1, 2025),
    ]
    assert_rows(
        ask("title_lifetimes", rows),
        [
            ("a", date(2018, 11, 1), date(2019, 4, 1), 4, 3, 2, 5, 5),
            ("b", *[date(2019, 9, 1)] * 2, 1, 1, 0, 0, 1),
        ],
    )


def test_title_cohort_decay(ask):
    rows = [
        make_row("a", 1, 2004),
        make_row("a", 2, 2018),
        make_row("b", 3, 2018),
        make_row("a", 4),
        make_row("a", 5, code="SONG"),
    ]
    expected_books = [("BOOK", 2018, 0, 2, 2, 5, 1.0), ("BOOK", 2018, 2, 2, 1, 4, 0.5)]
    assert_rows(
        ask("title_cohort_decay", rows),
        [*expected_books, ("SONG", 2020, 0, 1, 1, 5, 1.0)],
    )


def test_title_demand_spikes(ask):
    def make_title_rows(title, jan_count, feb_count, next_jan_count):
        return make_monthly_rows(
            title, [jan_count, feb_count, *[0] * 10, next_jan_count]
        )

    rows = (
        make_title_rows("exact", 10, 38, 20)
        + make_title_rows("busy", 10, 39, 20)
        + make_title_rows("surprise", 9, 0, 20)
    )
    spikes_df = ask(
        "title_demand_spikes",
        rows + make_title_rows("small", 1, 0, 19) + make_title_rows("young", 0, 1, 99),
    )
    assert_rows(
        spikes_df,
        [
            ("exact", date(2019, 1, 1), 20, 48, True),
            ("surprise", date(2019, 1, 1), 20, 9, False),
        ],
    )


def test_subject_trends(ask):
    rows = [
        make_row("a", 3, month=5, subjects="Sea, SEA ,,Maps"),
        make_row(None, 3, month=2, subjects="sea"),
        make_row("b", 2),
    ]
    assert_rows(
        ask("subject_trends", rows),
        [("sea", 2020, 6, 1, 0.75, 2), ("maps", 2020, 3, 1, 0.375, 5)],
    )


def test_work_format_split(ask):
    rows = [
        make_row("The café : a novel / A."),
        make_row("THE  CAFÉ (Unabridged)", 2, code="AUDIOBOOK"),
    ]
    rows += [
        make_row("The café [video]", 4, None, code=None),
        make_row("The cafe", 8, code="EBOOK"),
        make_row("/ by nobody"),
    ]
    assert_rows(
        ask("work_format_split", rows),
        [("the café", 3, 1, 0, 2, 4, 7), ("the cafe", 1, 0, 8, 0, 0, 8)],
    )


def test_ebook_print_substitution(ask):
    otter_rows = [
        make_row("Otter / A.", 10, 2018),
        make_row("OTTER", 7, 2019, code="EBOOK"),
        make_row("Otter", 2, 2019, 12),
    ]
    late_ebook_rows = [
        make_row("Late", 10, 2018, 6),
        make_row("Late", 1, 2019, 2, "EBOOK"),
        make_row("Late", 28, 2019, 6),
    ]
    assert_rows(
        ask("ebook_print_substitution", otter_rows + late_ebook_rows),
        [("otter", date(2019, 1, 1), 10, 2, 7, 15.0)],
    )


def test_checkout_cube(ask):
    cube_df = ask(
        "checkout_cube",
        [
            make_row("a", 1),
            make_row("a", 2, month=2),
            make_row(None, 4, month=2),
            make_row("b", 0),
        ],
    )
    monthly_metrics = [(1, 1, 1, 1), (2, 2, 6, 1), (None, 3, 7, 1)]
    grouping_keys = [(year, group) for year in (2020, None) for group in ("BOOK", None)]
    assert_rows(
        cube_df,
        [
            (year, month, group, *metrics)
            for year, group in grouping_keys
            for month, *metrics in monthly_metrics
        ],
    )


def test_era_adjusted_title_demand(ask):
    # The fit converges in the first iteration to demands 4 and 8 with factors 1/2 and 3/2.
    rows = [
        *make_monthly_rows("a", [2, 6]),
        *make_monthly_rows("b", [4, 12]),
        make_row("alone", 5),
        make_row(None),
    ]
    demand_df = ask("era_adjusted_title_demand", rows)
    assert_rows(demand_df, [("a", 2, 8, 4.0), ("b", 2, 16, 8.0), ("alone", 1, 5, 5.0)])


def test_approx_heavy_titles(ask):
    heavy_hitters_df = ask(
        "approx_heavy_titles",
        [
            make_row("most", 992),
            make_row("exact", 5, None),
            make_row("light", 3),
            make_row(None, 500),
        ],
    )
    assert_rows(
        heavy_hitters_df, [("BOOK", "most", 992, 1000), ("BOOK", "exact", 5, 1000)]
    )
