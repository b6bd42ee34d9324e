"""Data quality checks for problems that aggregated reports would hide."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    get,
    isnull,
    lag,
    length,
    lit,
    min_by,
    posexplode,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from lendscope.domain import CHECKOUT_KEY, REPORTING_YEARS, YearRange
from lendscope.functions.columns import with_pushdown_barrier
from lendscope.functions.counts import count_error_reason
from lendscope.functions.months import is_calendar_month, month_index, month_start
from lendscope.operators.export_records import parse_export_records
from lendscope.operators.rows import filter_dated_loans, filter_years, with_count
from lendscope.operators.totals import totals_by
from lendscope.sources.scratch import materialize

# Row-level validation errors, in the order they appear in the ``faults`` column.
ROW_FAULTS = ("format", "year", "month", "count", "title")


def unreadable_counts(checkouts: DataFrame) -> DataFrame:
    """Return unparseable count strings with the reason. They fail in strict mode and are silently ignored otherwise."""
    raw_count_stats = checkouts.groupBy("checkouts").agg(
        count("*").alias("num_rows"),
        F.min("checkout_year").alias("min_year"),
        F.max("checkout_year").alias("max_year"),
    )
    return (
        raw_count_stats.withColumn(
            "reason", with_pushdown_barrier(count_error_reason())
        )
        .filter("reason IS NOT NULL")
        .select("checkouts", "reason", "num_rows", "min_year", "max_year")
    )


def with_faults(checkouts: DataFrame, years: YearRange = REPORTING_YEARS) -> DataFrame:
    """Add ``checkout_count`` and ``faults``, a comma-separated list of failed checks that is empty for valid rows.

    Zero counts, unknown format codes and placeholder titles are considered valid.
    """
    validation_rules = {
        "format": trim("material_type") != "",
        "year": col("checkout_year").between(*years),
        "month": is_calendar_month(),
        "count": col("checkout_count") >= 0,
        "title": trim("title") != "",
    }
    failed_checks = (
        when(validation_rules[rule_name], None).otherwise(rule_name)
        for rule_name in ROW_FAULTS
    )
    return with_count(checkouts).withColumn("faults", concat_ws(",", *failed_checks))


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column as a string: null, empty and distinct counts, maximum length and most frequent value.

    All metrics are exact and derived from per-column value frequencies computed in a single scan.
    """
    column_names = lit(df.columns)
    unpivoted = df.select(
        posexplode(array(*(df[column].cast("string") for column in df.columns)))
    )
    frequencies = unpivoted.groupBy("pos", col("col").alias("value")).agg(
        count("*").alias("num_rows")
    )
    column_positions = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id) AS pos", "0L AS num_rows"
    )
    return (
        frequencies.unionByName(column_positions, allowMissingColumns=True)
        .groupBy("pos")
        .agg(
            expr("sum(if(value IS NULL, num_rows, 0))").alias("null_rows"),
            expr("sum(if(value = '', num_rows, 0))").alias("empty_rows"),
            count("value").alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
            expr(
                "min((-num_rows AS rarity, value)) FILTER (WHERE value IS NOT NULL)"
            ).alias("top"),
        )
        .select(
            get(column_names, "pos").alias("column_name"),
            "null_rows",
            "empty_rows",
            "distinct_values",
            "max_length",
            col("top.value").alias("top_value"),
            zeroifnull(-col("top.rarity")).alias("top_rows"),
        )
    )


def repeated_key_audit(checkouts: DataFrame) -> DataFrame:
    """Return duplicate (title, format, year, month) keys and the checkouts overcounted by exact duplicate rows.

    Descriptive columns are only needed to distinguish rows within a key, so they are shuffled as a 128-bit hash.
    """
    descriptive_cols = [
        checkouts[column]
        for column in checkouts.columns
        if column not in (*CHECKOUT_KEY, "checkouts")
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*descriptive_cols, *map(isnull, descriptive_cols)]
    hash_cols = (
        xxhash64(lit(seed), *hash_inputs).alias(f"digest_{seed}") for seed in range(2)
    )
    distinct_rows = with_count(
        checkouts.groupBy(*CHECKOUT_KEY, "checkouts", *hash_cols).agg(
            count("*").alias("copies")
        )
    )
    return (
        distinct_rows.groupBy(*CHECKOUT_KEY)
        .agg(
            F.sum("copies").alias("num_rows"),
            count("*").alias("distinct_rows"),
            expr("sum(copies * coalesce(checkout_count, 0))").alias("total_checkouts"),
            expr("sum((copies - 1) * coalesce(checkout_count, 0))").alias(
                "copied_checkouts"
            ),
        )
        .filter("num_rows > 1")
    )


def format_month_gaps(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return gaps between each format code's first and last month, which suggest missing files or closures."""
    months = (
        filter_years(checkouts, years)
        .filter(is_calendar_month() & col("material_type").isNotNull())
        .select("material_type", month_index().alias("month"))
        .distinct()
    )
    month = col("month")
    previous_month = col("previous")
    return (
        months.withColumn(
            "previous",
            lag(month).over(Window.partitionBy("material_type").orderBy(month)),
        )
        .filter(month - previous_month > 1)
        .select(
            "material_type",
            month_start(previous_month + 1).alias("gap_start"),
            month_start(month - 1).alias("gap_end"),
            (month - previous_month - 1).cast("int").alias("missing_months"),
        )
    )


def lending_outages(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS, max_share: float = 0.25
) -> DataFrame:
    """Return months in which a lending system's checkouts fell below ``max_share`` of its baseline, with the shortfall.

    This detects closures and partially loaded months that gap detection misses. The baseline is the median of
    the previous twelve non-outage months, so a long closure does not lower it. Each system is evaluated from a
    year after its first month through the last month in the table, so systems that stop reporting are still flagged.
    """
    monthly_totals = materialize(
        totals_by(filter_dated_loans(checkouts, years), "checkout_type", "month_index"),
        "system-months",
    )
    last_month = monthly_totals.agg(F.max("month_index")).first()[0] or 0
    # The collections are bounded: each system has at most one entry per month in the year range.
    series_by_system = monthly_totals.groupBy("checkout_type").agg(
        expr(
            "map_from_entries(collect_list((month_index, total_checkouts))) AS by_month"
        ),
        expr(f"sequence(min(month_index), {last_month}) AS life"),
    )
    baseline_sql = "if(size(past.sound) = 12, (array_sort(past.sound)[5] + array_sort(past.sound)[6]) / 2, NULL)"
    monthly_baselines_sql = f"""
        aggregate(
            totals,
            (CAST(array() AS array<bigint>) AS sound, CAST(array() AS array<double>) AS usual),
            (past, total) -> (
                if(total < {max_share} * {baseline_sql}, past.sound, slice(array_prepend(past.sound, total), 1, 12)) AS sound,
                array_append(past.usual, {baseline_sql}) AS usual
            )
        ).usual
    """
    return (
        series_by_system.withColumn(
            "totals", expr("transform(life, month -> coalesce(by_month[month], 0))")
        )
        .withColumn("usual", expr(monthly_baselines_sql))
        .selectExpr(
            "checkout_type",
            "inline(arrays_zip(life, totals, usual)) AS (month_index, total, usual)",
        )
        .filter(col("total") < max_share * col("usual"))
        .select("checkout_type", month_start().alias("month_start"), "total", "usual")
        .withColumn("shortfall", expr("usual - total"))
        .withColumnsRenamed({"total": "total_checkouts", "usual": "usual_checkouts"})
    )


def export_overlap(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Measure each export's overlap with lower-ID exports, which would be double-counted if all were loaded.

    Records are matched on title, format, year, month and parsed count.
    """
    records = parse_export_records(lines, headers)
    record_counts = records.groupBy("export_id", *CHECKOUT_KEY, "checkout_count").agg(
        count("*").alias("records")
    )
    record_counts = materialize(record_counts, "export-copies")
    first_export_adjustments = (
        record_counts.groupBy(*CHECKOUT_KEY, "checkout_count")
        .agg(
            F.min("export_id").alias("export_id"),
            min_by("records", "export_id").alias("records"),
        )
        .selectExpr(
            "export_id", "checkout_count", "0L AS records", "-records AS repeated"
        )
    )
    # Count every record as a duplicate, then subtract it again for the first export that contains it.
    return (
        record_counts.selectExpr(
            "export_id", "checkout_count", "records", "records AS repeated"
        )
        .union(first_export_adjustments)
        .groupBy("export_id")
        .agg(
            expr("sum(records) AS num_records"),
            expr("sum(repeated) AS repeated_records"),
            expr("coalesce(sum(records * checkout_count), 0) AS total_checkouts"),
            expr("coalesce(sum(repeated * checkout_count), 0) AS repeated_checkouts"),
        )
    )
