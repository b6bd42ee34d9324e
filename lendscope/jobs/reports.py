"""End-to-end jobs for the standard reports, from CSV exports to chart-ready tables.

Each report parses the exports once, materializes only the data it needs, and writes all its tables from that.
With ``strict``, an unparseable count fails the report before any table is overwritten.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from lendscope.domain import (
    HOLIDAY_FORMATS,
    HOLIDAY_PHRASES,
    REPORTING_YEARS,
    YearRange,
)
from lendscope.functions.columns import any_of, with_pushdown_barrier
from lendscope.functions.formats import display_label
from lendscope.functions.months import is_calendar_month
from lendscope.functions.ratios import scaled_ratio
from lendscope.functions.titles import is_placeholder, series_conditions
from lendscope.jobs.support import write_tables
from lendscope.operators.export_records import (
    parse_export_records,
    filter_lines_by_phrases,
)
from lendscope.operators.ranking import ranking_sort_keys, top_k
from lendscope.operators.rows import with_count
from lendscope.operators.totals import totals_by, with_pie_shares
from lendscope.plans.format_mix import monthly_mix_sql
from lendscope.plans.format_totals import build_format_bar_data
from lendscope.plans.overview import (
    checkout_range,
    describe_schema,
    overview_of_formats,
)
from lendscope.plans.schemas import (
    compute_column_stats,
    merge_export_schemas,
    infer_export_schemas,
    schema_columns,
)
from lendscope.plans.seasonality import title_match_counts, title_seasonality
from lendscope.plans.uncataloged import compute_placeholder_share
from lendscope.sources.export_files import ExportPaths
from lendscope.sources.exports import read_exports
from lendscope.sources.scratch import materialize, scratch_scope
from lendscope.sources.tables import CORE_COLUMNS
from lendscope.sources.views import register_view


@scratch_scope()
def raw_schema_report(
    spark: SparkSession, exports: ExportPaths, output_dir: str
) -> DataFrame:
    """Write and return the merged ``schema`` of all exports, and write the per-export schemas as ``export_columns``.

    The files may have arbitrary columns.
    """
    column_stats = materialize(
        compute_column_stats(*read_exports(spark, exports, known_columns=False)),
        "column-figures",
    )
    results = {
        "schema": merge_export_schemas(column_stats),
        "export_columns": infer_export_schemas(column_stats),
    }
    return write_tables(results, output_dir)["schema"].orderBy("position")


@scratch_scope()
def basic_profile_report(
    spark: SparkSession,
    exports: ExportPaths,
    output_dir: str,
    strict: bool = False,
    export_columns: bool = False,
) -> DataFrame:
    """Profile the exports: row count, ranges, top books, format totals and uncataloged share.

    Writes one table per section, and ``columns`` with the loaded table's schema. With ``export_columns``, a second
    pass adds the exports' raw columns and types. Returns the written metrics as ``section``, ``item`` and ``amount``.
    """
    lines, headers = read_exports(spark, exports)
    records = parse_export_records(lines, headers)
    summary = materialize(_build_profile_summary(records, strict), "profile-summary")
    books = summary.filter("material_type = 'BOOK'")
    format_stats = summary.groupBy("material_type").agg(
        F.sum("num_rows").alias("num_rows"),
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
    )
    top_books = top_k(
        totals_by(books, "title", value="total_checkouts"),
        ranking_sort_keys("title"),
        5,
    )
    results = {
        "columns": describe_schema(records),
        "overview": overview_of_formats(format_stats),
        "book_range": checkout_range(books),
        "top_books": top_books.select("position", "title", "total_checkouts"),
        "formats": totals_by(summary, "material_type", value="total_checkouts"),
        "folded": build_format_bar_data(summary),
        "uncataloged": compute_placeholder_share(
            summary, col("is_placeholder"), "total_checkouts"
        ).withColumn(
            "basis_points",
            scaled_ratio("uncataloged_checkouts", "total_checkouts", 10_000),
        ),
    }
    if export_columns:
        results["export_columns"] = schema_columns(lines, headers)
    tables = write_tables(results, output_dir)

    def unpivot_metrics(section: str, **metric_columns: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{metric}', bigint({column})" for metric, column in metric_columns.items()
        )
        stack_expr = f"stack({len(metric_columns)}, {stack_args}) AS (item, amount)"
        return tables[section].selectExpr(f"'{section}' AS section", stack_expr)

    def select_totals(section: str, key: str) -> DataFrame:
        return tables[section].selectExpr(
            f"'{section}' AS section", f"{key} AS item", "total_checkouts AS amount"
        )

    sections = [
        unpivot_metrics(
            "overview",
            rows="num_rows",
            min_year="min_year",
            max_year="max_year",
            formats="num_material_types",
        ),
        unpivot_metrics("book_range", min="min_checkouts", max="max_checkouts"),
        select_totals("top_books", "title"),
        select_totals("formats", "material_type"),
        select_totals("folded", "material_type"),
        unpivot_metrics(
            "uncataloged",
            checkouts="uncataloged_checkouts",
            total="total_checkouts",
            basis_points="basis_points",
        ),
    ]
    return reduce(DataFrame.union, sections)


def holiday_seasonality_report(
    spark: SparkSession,
    exports: ExportPaths,
    output_dir: str,
    phrases: Mapping[str, str] = HOLIDAY_PHRASES,
    formats: Sequence[str] = HOLIDAY_FORMATS,
    strict: bool = False,
) -> DataFrame:
    """Report checkouts by calendar month for each title series.

    Writes ``monthly_totals`` and ``series_rows``, which also lists series without a match. All records are
    registered as the SQL view ``library``, on which ``SEASONALITY_STATEMENT`` returns the same totals.
    """
    lines, headers = read_exports(spark, exports)
    register_view(parse_export_records(lines, headers), strict=strict)

    with scratch_scope():
        candidates = parse_export_records(
            filter_lines_by_phrases(lines, phrases.values()), headers
        )
        # Block predicate pushdown so that the title is unquoted once rather than once per phrase.
        candidates = candidates.select(
            with_pushdown_barrier(struct(*CORE_COLUMNS)).alias("record")
        ).select("record.*")
        matches = candidates.filter(
            any_of(series_conditions(phrases, formats).values())
        )
        matches = materialize(with_count(matches, strict), "holiday-records")
        results = {
            "monthly_totals": title_seasonality(matches, phrases, formats),
            "series_rows": title_match_counts(matches, phrases, formats),
        }
        tables = write_tables(results, output_dir)
    series_rows = tables["series_rows"].withColumnRenamed("num_rows", "series_rows")
    return (
        tables["monthly_totals"]
        .join(series_rows, "series_name")
        .orderBy("series_name", "checkout_month")
    )


def format_trends_report(
    spark: SparkSession,
    exports: ExportPaths,
    output_dir: str,
    years: YearRange = REPORTING_YEARS,
    strict: bool = False,
) -> DataFrame:
    """Report the format mix by year and by calendar month, with the percentage of each displayed pie slice.

    Writes ``by_year``, ``by_month`` and ``years_found``, and returns the union of the first two, labeled by
    ``grain`` and ``period``. All records are registered as the SQL view ``library``.
    """
    records = parse_export_records(*read_exports(spark, exports))
    with scratch_scope():
        monthly = materialize(
            monthly_mix_sql(records, years=years, strict=strict), "monthly-mix"
        )
        month_share = when(is_calendar_month("period"), col("share_pct"))
        results = {
            "by_year": _compute_format_mix(monthly, "year"),
            "by_month": _compute_format_mix(monthly, "month").withColumn(
                "share_pct", month_share
            ),
            "years_found": monthly.selectExpr(
                "count(DISTINCT checkout_year) AS num_years"
            ),
        }
        tables = write_tables(results, output_dir)
    return tables["by_year"].union(tables["by_month"])


def _build_profile_summary(records: DataFrame, strict: bool) -> DataFrame:
    """Pre-aggregate records to the coarsest grain the profile allows. Only books keep their title and raw count."""
    rows = records.select(
        with_pushdown_barrier(struct(*CORE_COLUMNS)).alias("record")
    ).select("record.*")
    book_columns = (
        expr(f"if(material_type = 'BOOK', {column}, NULL) AS {column}")
        for column in ("title", "checkouts")
    )
    return (
        with_count(rows, strict)
        .groupBy(
            "material_type", is_placeholder().alias("is_placeholder"), *book_columns
        )
        .agg(
            count("*").alias("num_rows"),
            F.min("checkout_year").alias("min_year"),
            F.max("checkout_year").alias("max_year"),
            F.sum("checkout_count").alias("total_checkouts"),
        )
    )


def _compute_format_mix(monthly: DataFrame, grain: str) -> DataFrame:
    totals = totals_by(
        monthly,
        col(f"checkout_{grain}").alias("period"),
        "material_group",
        value="total_checkouts",
    )
    return (
        with_pie_shares(totals, "period")
        .select(
            lit(grain).alias("grain"),
            "period",
            "material_group",
            display_label("material_group").alias("display_label"),
            "total_checkouts",
            "share_pct",
        )
        .orderBy("period", "material_group")
    )
