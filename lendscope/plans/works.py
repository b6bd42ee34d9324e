"""Work-level analyses of print versus digital checkouts.

A work is identified by its normalized title, which ignores subtitle, notes, case and punctuation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, inline

from lendscope.domain import REPORTING_YEARS, YearRange
from lendscope.functions.columns import with_pushdown_barrier
from lendscope.functions.counts import sum_where
from lendscope.functions.months import month_start
from lendscope.functions.titles import normalize_work_title
from lendscope.operators.rows import filter_dated_loans, filter_loans, filter_titled

_FORMAT_BY_COLUMN = {
    "book_checkouts": "BOOK",
    "ebook_checkouts": "EBOOK",
    "audiobook_checkouts": "AUDIOBOOK",
}


def work_format_split(checkouts: DataFrame) -> DataFrame:
    """Return each work's number of title variants and its book, e-book, audiobook and other checkouts."""
    title_totals = (
        filter_loans(filter_titled(checkouts))
        .groupBy("title")
        .agg(
            *(
                sum_where(col("material_type") == code).alias(name)
                for name, code in _FORMAT_BY_COLUMN.items()
            ),
            F.sum("checkout_count").alias("total_checkouts"),
        )
    )
    return (
        _with_work_name(title_totals)
        .groupBy("work_name")
        .agg(
            count("*").alias("title_variants"),
            *(F.sum(name).alias(name) for name in _FORMAT_BY_COLUMN),
            expr(f"sum(total_checkouts - {' - '.join(_FORMAT_BY_COLUMN)})").alias(
                "other_checkouts"
            ),
            F.sum("total_checkouts").alias("total_checkouts"),
        )
    )


def ebook_print_substitution(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS, months: int = 12
) -> DataFrame:
    """Compare each work's print checkouts in the ``months`` months before and starting from its first e-book month.

    ``expected_book_after`` projects the work's print checkouts using the overall print trend, so a shortfall
    suggests e-book substitution. Works too close to either end of the data for both full periods are excluded.
    """
    loans = filter_dated_loans(filter_titled(checkouts), years)
    book_total, ebook_total = (
        sum_where(col("material_type") == code).alias(code.lower())
        for code in ("BOOK", "EBOOK")
    )
    before_frame = (-months, -1)
    after_frame = (0, months - 1)

    # Safe to broadcast: one row per month in the year range. Each month contributes to the before and after
    # totals of the surrounding months.
    print_baseline = (
        loans.groupBy("month_index")
        .agg(book_total)
        .selectExpr(
            "min(month_index) AS first",
            "max(month_index) AS last",
            "collect_list((month_index, book)) AS all",
        )
        .select("first", "last", inline("all"))
        .withColumn("since", expr(f"explode(sequence({-months}, {months - 1}))"))
        .withColumn("month_index", expr("month_index - since"))
        .filter(
            f"month_index - {months} >= first AND month_index + {months - 1} <= last"
        )
        .groupBy("month_index")
        .agg(
            expr("sum(if(since < 0, book, 0)) AS all_before"),
            expr("sum(if(since >= 0, book, 0)) AS all_after"),
        )
    )

    work_window = Window.partitionBy("work_name").orderBy("month_index")
    first_ebook_months = (
        _with_work_name(loans.filter("material_type IN ('BOOK', 'EBOOK')"))
        .groupBy("work_name", "month_index")
        .agg(book_total, ebook_total)
        .withColumns(
            {
                "ebook_so_far": F.sum("ebook").over(work_window),
                "book_before": F.sum("book").over(
                    work_window.rangeBetween(*before_frame)
                ),
                "book_after": F.sum("book").over(
                    work_window.rangeBetween(*after_frame)
                ),
                "ebook_after": F.sum("ebook").over(
                    work_window.rangeBetween(*after_frame)
                ),
            }
        )
        .filter("ebook > 0 AND ebook = ebook_so_far AND book_before > 0")
    )
    return first_ebook_months.join(broadcast(print_baseline), "month_index").select(
        "work_name",
        month_start().alias("ebook_month"),
        "book_before",
        "book_after",
        "ebook_after",
        expr("double(book_before) * all_after / all_before AS expected_book_after"),
    )


def _with_work_name(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "work_name", with_pushdown_barrier(normalize_work_title())
    ).filter("work_name != ''")
