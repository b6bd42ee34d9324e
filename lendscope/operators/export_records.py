"""Validate the lines of CSV exports and parse them into typed records."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnull, size, struct, when

from lendscope.functions.columns import any_of, with_pushdown_barrier
from lendscope.functions.counts import parse_count, parse_int
from lendscope.functions.csv_fields import (
    tokenize_csv,
    field_count,
    field_text_sql,
    field_value_sql,
)
from lendscope.operators.joins import join_lookup
from lendscope.sources.export_files import FILE_KEY
from lendscope.sources.tables import (
    CSV_NAMES,
    HEADER,
    INTEGER_COLUMNS,
    RECORD,
    REJECTED,
)

LINE_KEY = (*FILE_KEY, "line_no")
RECORD_COLUMNS = (*CSV_NAMES, "checkout_count", "extra_columns")
QUARANTINE_COLUMNS = (*LINE_KEY, "reason", "field_count", "line_text")


def classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add each line's ``outcome``, its ``field_count``, and the ``reason`` if it is rejected.

    Rejection reasons, in order of precedence, are ``blank``, ``quoting``, ``header`` (the export's
    header is not valid CSV) and ``field_count``. The line's ``tokens`` and its export's layout
    columns are retained for :func:`with_record_columns`.
    """
    is_header = col("line_text") == col("header_text")
    reason = (
        when(is_header, None)
        .when(col("line_text") == "", "blank")
        .otherwise(layout_error_reason())
    )
    # Headers in a local relation have already been size-checked, so they are safe to broadcast.
    if headers.isLocal():
        with_layouts = lines.join(broadcast(parse_export_layouts(headers)), "export_id")
    else:
        with_layouts = join_lookup(
            lines,
            parse_export_layouts(headers),
            ["export_id"],
            spread_by=["line_no", "line_text"],
        )
    return (
        with_layouts.withColumn(
            "tokens", with_pushdown_barrier(tokenize_csv("line_text"))
        )
        .withColumn("field_count", when(col("line_text") != "", field_count("tokens")))
        .withColumn("reason", reason)
        .withColumn(
            "outcome",
            when(is_header, HEADER)
            .when(col("reason").isNull(), RECORD)
            .otherwise(REJECTED),
        )
    )


def layout_error_reason() -> Column:
    """Validate ``field_count`` against ``column_names`` and return the rejection reason, or null if valid."""
    return (
        when(isnull("field_count"), "quoting")
        .when(isnull("column_names"), "header")
        .when(col("field_count") != size("column_names"), "field_count")
    )


def has_outcome(outcome: str) -> Column:
    """Return whether a classified line has the given outcome."""
    return col("outcome") == outcome


def with_record_columns(classified: DataFrame) -> DataFrame:
    """Add the checkout table's columns, with any unrecognized columns as strings in the ``extra_columns`` map.

    Empty and missing fields are null, as are all fields of non-record lines.
    """
    field_exprs = {
        column: f"{field_value_sql(f'get(fields, known_positions[{index}])')} AS {column}"
        for index, column in enumerate(CSV_NAMES)
    }
    # Parsing and filtering reference each number repeatedly; generators ensure it is unquoted and parsed only once.
    raw_numbers_sql = ", ".join(
        field_exprs.pop(column) for column in (*INTEGER_COLUMNS, "checkouts")
    )
    numbers = struct(*(parse_int(column).alias(column) for column in INTEGER_COLUMNS))
    extra_sql = f"transform_values(extra_positions, (name, position) -> {field_value_sql('get(fields, position)')})"
    return (
        classified.withColumn("fields", when(has_outcome(RECORD), col("tokens")))
        .selectExpr(
            "*",
            f"inline(array(struct({raw_numbers_sql})))",
            *field_exprs.values(),
            f"{extra_sql} AS extra_columns",
        )
        .withColumn("numbers", with_pushdown_barrier(numbers))
        .drop(*INTEGER_COLUMNS)
        .select("*", "numbers.*", parse_count().alias("checkout_count"))
    )


def parse_export_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the valid lines into a checkout table."""
    classified = classify_lines(lines, headers)
    return with_record_columns(classified.filter(has_outcome(RECORD))).select(
        *FILE_KEY, *RECORD_COLUMNS
    )


def filter_lines_by_phrases(lines: DataFrame, phrases: Iterable[str]) -> DataFrame:
    """Prefilter to lines where a field may contain one of the phrases. This is much cheaper than tokenizing."""
    return lines.filter(
        any_of(
            col("line_text").contains(phrase.replace('"', '""')) for phrase in phrases
        )
    )


def parse_export_layouts(headers: DataFrame) -> DataFrame:
    """Parse each export's header into zero-based column positions (-1 if missing). Duplicates use the first match."""
    known_names = "array(" + ", ".join(f"'{name}'" for name in CSV_NAMES.values()) + ")"
    position = "CAST(array_position(column_names, name) AS int) - 1"
    return (
        headers.select(
            "export_id", "header_text", tokenize_csv("header_text").alias("tokens")
        )
        .withColumn("width", field_count("tokens"))
        .withColumn(
            "column_names",
            expr(
                f"transform(slice(tokens, 1, width), token -> {field_text_sql('token')})"
            ),
        )
        .selectExpr(
            "export_id",
            "header_text",
            "column_names",
            f"transform({known_names}, name -> {position}) AS known_positions",
            f"map_from_entries(transform(array_except(column_names, {known_names}), name -> (name, {position})))"
            " AS extra_positions",
        )
    )
