"""Schema inference for raw CSV exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    struct,
)

from lendscope.functions.csv_fields import field_value_sql
from lendscope.operators.export_records import classify_lines, has_outcome
from lendscope.sources.tables import RECORD, REJECTED

# Column types from narrowest to widest. The SQL returns the index of the narrowest type that can hold a value.
_TYPES = ("int", "bigint", "double", "string")
_TYPE_INFERENCE_SQL = r"""
    CASE
        WHEN token IN (',', ',""') OR token IS NULL THEN NULL
        WHEN value IS NULL OR value NOT RLIKE '\\A[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\z' THEN 3
        WHEN contains(value, '.') OR contains(value, 'e') OR contains(value, 'E') THEN 2
        WHEN try_cast(value AS bigint) IS NULL THEN 2
        WHEN try_cast(value AS bigint) NOT BETWEEN -2147483648 AND 2147483647 THEN 1
        ELSE 0
    END
"""
# Signs and digits sort between these bounds, so most non-numeric tokens can be ruled out without unquoting them.
_NUMERIC_PREFILTER_SQL = (
    """token BETWEEN ',+' AND ',:' OR token BETWEEN ',"+' AND ',":'"""
)


def schema_columns(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each export's columns with their narrowest compatible type and null count.

    This exposes schema drift and malformed columns before loading. A single value with a thousands separator
    widens its column to ``string``.
    """
    return infer_export_schemas(compute_column_stats(lines, headers))


def compute_column_stats(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute the export's ``records``, the ``null_values`` and the ``widest`` type per column of each valid header."""
    # Keep header lines so that an export with no records still lists its columns.
    fields = (
        classify_lines(lines, headers)
        .filter(~has_outcome(REJECTED))
        .select(
            "export_id",
            "tokens",
            has_outcome(RECORD).alias("is_record"),
            posexplode("column_names"),
        )
        .withColumn("token", expr("if(is_record, tokens[pos], NULL)"))
        .withColumn(
            "value",
            expr(f"if({_NUMERIC_PREFILTER_SQL}, {field_value_sql('token')}, NULL)"),
        )
        .withColumn("needed", expr(_TYPE_INFERENCE_SQL))
    )
    return fields.groupBy(
        "export_id", expr("pos + 1 AS position"), expr("col AS column_name")
    ).agg(
        F.max("needed").alias("widest"),
        expr("count_if(is_record)").alias("records"),
        expr("count_if(is_record AND needed IS NULL)").alias("null_values"),
    )


def infer_export_schemas(column_stats: DataFrame) -> DataFrame:
    """Infer the schema of each export from the output of :func:`compute_column_stats`."""
    return column_stats.select(
        "export_id", "position", "column_name", _data_type(col("widest")), "null_values"
    )


def merge_export_schemas(column_stats: DataFrame) -> DataFrame:
    """Merge all export schemas, ordering columns by first appearance and flagging type drift.

    A column missing from an export counts as null in all of that export's records. Unnamed columns are dropped, and
    duplicate names within a header resolve to the first occurrence. The unpartitioned windows process only one row
    per column name.
    """
    deduplicated_stats = column_stats.groupBy("export_id", "column_name").agg(
        F.min(struct("position", "widest", "records", "null_values")).alias("first")
    )
    merged_columns = (
        deduplicated_stats.select("export_id", "column_name", "first.*")
        .groupBy("column_name")
        .agg(
            F.min(struct("export_id", "position")).alias("appearance"),
            _data_type(F.max("widest")),
            count("*").alias("num_exports"),
            expr("sum(records - null_values)").alias("filled"),
            # Count records only at position 1 so that each export is counted exactly once.
            expr("sum(if(position = 1, records, 0))").alias("records"),
            expr("NOT min(widest) <=> max(widest)").alias("has_type_drift"),
        )
    )
    return (
        merged_columns.withColumn(
            "null_values", F.sum("records").over(Window.partitionBy()) - col("filled")
        )
        .filter("column_name != ''")
        .withColumn("position", row_number().over(Window.orderBy("appearance")))
        .select(
            "column_name",
            "position",
            "data_type",
            "num_exports",
            "null_values",
            "has_type_drift",
        )
        .orderBy("position")
    )


def _data_type(type_index: Column) -> Column:
    return coalesce(get(lit(list(_TYPES)), type_index), lit("string")).alias(
        "data_type"
    )
