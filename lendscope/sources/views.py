"""Expose the checkout table as a SQL view."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendscope.functions.columns import literal
from lendscope.operators.rows import with_count
from lendscope.sources.tables import CSV_NAMES

VIEW_NAME = "library"


def register_view(
    checkouts: DataFrame, name: str = VIEW_NAME, strict: bool = False
) -> None:
    """Register checkout rows as a temporary view, with the parsed count as ``checkout_count``.

    Columns are also aliased to their CSV names, such as ``MaterialType``, so queries written against
    the raw files run unchanged. With ``strict``, a query fails if it uses an unparseable count.
    """
    aliases = {
        csv_name: col(column)
        for column, csv_name in CSV_NAMES.items()
        if column in checkouts.columns and csv_name.lower() != column
    }
    with_count(checkouts, strict).withColumns(aliases).createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL statement with ``:named`` parameters.

    Parameters are bound as values, so quotes, ``%`` and ``_`` in them are plain text. A dict becomes a SQL map.
    A list becomes a SQL array, except in ``IN (:name)``, where it expands to one value per item for predicate pushdown.
    """
    bindings = dict(parameters or {})
    for parameter, value in list(bindings.items()):
        if isinstance(value, list | tuple):
            item_bindings = {
                f"{parameter}_item_{index}": item for index, item in enumerate(value)
            }
            placeholders = (
                ", ".join(f":{name}" for name in item_bindings)
                or "SELECT NULL WHERE false"
            )
            statement = re.sub(
                rf"(?i)\bIN\s*\(\s*:{parameter}\s*\)", f"IN ({placeholders})", statement
            )
            bindings.update(item_bindings)
    return spark.sql(
        statement, args={key: literal(value) for key, value in bindings.items()}
    )
