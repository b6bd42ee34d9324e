"""Reassembly of multiline CSV records, whose quoted fields contain line breaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lendscope.functions.columns import with_pushdown_barrier
from lendscope.functions.csv_fields import tokenize_csv, field_count
from lendscope.operators.export_records import (
    classify_lines,
    parse_export_layouts,
    layout_error_reason,
)
from lendscope.operators.joins import join_lookup
from lendscope.operators.ordered import ROWS_PER_BLOCK
from lendscope.sources.export_files import FILE_KEY
from lendscope.sources.exports import get_position_columns
from lendscope.sources.scratch import materialize
from lendscope.sources.tables import REJECTED

_SPAN_KEY = (*FILE_KEY, "span")


def classify_multiline_records(
    lines: DataFrame, headers: DataFrame, lines_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Classify records like ``classify_lines``, ending a record only where the file's running quote count is even.

    Each record has its first line's ``line_no`` and its number of lines in ``line_count``. An unmatched quote
    can open a span that runs to the end of a huge file, so spans are validated line by line and assembled
    only if they form a valid record. Each line of an invalid span is rejected separately, with the span's reason.
    """
    tagged_lines = _with_spans(lines, lines_per_block)
    span_lines = tagged_lines.filter("span IS NOT NULL")
    invalid_spans = materialize(
        _find_invalid_spans(span_lines, headers), "broken-spans"
    )
    span_lines = join_lookup(
        span_lines, invalid_spans, _SPAN_KEY, spread_by=["line_no"], how="left"
    )

    single_line_exprs = (*FILE_KEY, "line_no", "line_text", "1L AS line_count")
    multiline_records = (
        span_lines.filter("reason IS NULL")
        .groupBy(*_SPAN_KEY)
        .agg(sort_array(collect_list(struct("line_no", "line_text"))).alias("parts"))
        .selectExpr(
            *FILE_KEY,
            "parts[0].line_no AS line_no",
            r"array_join(parts.line_text, '\n') AS line_text",
            "CAST(size(parts) AS bigint) AS line_count",
        )
    )
    records = (
        tagged_lines.filter("span IS NULL")
        .selectExpr(*single_line_exprs)
        .unionByName(multiline_records)
    )
    rejected_lines = span_lines.filter("reason IS NOT NULL").selectExpr(
        *single_line_exprs, f"'{REJECTED}' AS outcome", "reason"
    )
    return classify_lines(records, headers).unionByName(
        rejected_lines, allowMissingColumns=True
    )


def _with_spans(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Add a ``span`` ID to each range from one line with an odd quote count to the next; null for other lines.

    The text is read and materialized once, with a running count of odd-quote lines per block. A per-block offset
    table then supplies the count from preceding blocks and, for CSV file splits, the absolute line numbers.
    """
    block_key = [*get_position_columns(lines)[:-1], "block"]
    blocks = lines.selectExpr(
        "*",
        f"line_no DIV {lines_per_block} AS block",
        """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 AS odd""",
    )
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    materialized = materialize(
        blocks.withColumn("odd_lines", F.sum("odd").over(running_window)), "export-text"
    )
    return (
        join_lookup(
            materialized,
            _block_offsets(materialized, block_key),
            block_key,
            spread_by=["line_no"],
        )
        .selectExpr(
            *FILE_KEY,
            "line_no + shift AS line_no",
            "line_text",
            "odd",
            "odd_before + odd_lines AS odd_lines",
        )
        .selectExpr(
            "*",
            "(odd_lines - odd) % 2 = 1 AS starts_quoted",
            "odd_lines % 2 = 1 AS ends_quoted",
        )
        .withColumn(
            "span",
            expr("if(starts_quoted OR ends_quoted, (odd_lines + 1) DIV 2, NULL)"),
        )
        .drop("odd", "odd_lines")
    )


def _block_offsets(blocks: DataFrame, block_key: list[str]) -> DataFrame:
    """Return each block's count of preceding odd-quote lines in its file and its line number offset, ``shift``."""
    block_stats = blocks.groupBy(*block_key).agg(
        F.sum("odd").alias("odd"),
        count("*").alias("size"),
        F.min("line_no").alias("first_line_no"),
    )
    preceding_window = (
        Window.partitionBy(*FILE_KEY)
        .orderBy(*block_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    odd_before, lines_before = (
        zeroifnull(F.sum(name).over(preceding_window)) for name in ("odd", "size")
    )
    line_offset = (
        lines_before + 1 - col("first_line_no") if "split" in block_key else lit(0)
    )
    offsets = block_stats.select(
        *block_key, odd_before.alias("odd_before"), line_offset.alias("shift")
    )
    return materialize(offsets, "block-offsets")


def _find_invalid_spans(span_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the spans that do not form a valid record, with the rejection ``reason``.

    A span is valid CSV if it is terminated and each of its lines is valid once its quotes are balanced.
    Adjacent lines then share exactly one field.
    """
    balanced_text = expr(
        """concat(if(starts_quoted, '"', ''), line_text, if(ends_quoted, '"', ''))"""
    )
    is_valid = ~bool_and("ends_quoted") & bool_and(isnotnull("fields"))
    spans = (
        span_lines.withColumn(
            "tokens", with_pushdown_barrier(tokenize_csv(balanced_text))
        )
        .withColumn("fields", field_count("tokens"))
        .groupBy(*_SPAN_KEY)
        .agg(when(is_valid, F.sum(col("fields") - 1) + 1).alias("field_count"))
    )
    layouts = parse_export_layouts(headers).select("export_id", "column_names")
    return (
        join_lookup(spans, layouts, ["export_id"], spread_by=["file_name", "span"])
        .select(*_SPAN_KEY, layout_error_reason().alias("reason"))
        .filter("reason IS NOT NULL")
    )
