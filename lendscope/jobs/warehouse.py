"""Normalize the wide checkout table into an item dimension and a narrow fact table that references it.

An item is a distinct combination of the descriptive columns. Nulls equal each other but differ from empty strings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, xxhash64, zeroifnull

from lendscope.jobs.support import DataCheckError
from lendscope.operators.components import node_id
from lendscope.operators.joins import join_lookup
from lendscope.operators.ordered import ROWS_PER_BLOCK, with_block_window_columns
from lendscope.operators.rows import with_count
from lendscope.sources.scratch import materialize, scratch_scope
from lendscope.sources.stored import StoredTable
from lendscope.sources.tables import CSV_NAMES, ensure_min_partitions

ITEM_COLUMNS = (
    "title",
    "material_type",
    "isbn",
    "creator",
    "subjects",
    "publisher",
    "publication_year",
)
FACT_COLUMNS = (
    "checkout_year",
    "checkout_month",
    "checkouts",
    "usage_class",
    "checkout_type",
)


class Warehouse:
    """The ``items`` and ``facts`` tables in ``output_dir``. Items are append-only, so surrogate keys are stable."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._items = StoredTable(
            spark, f"{output_dir}/items", partition_by=["ids_above"]
        )
        self._facts = StoredTable(
            spark, f"{output_dir}/facts", partition_by=["load_id"]
        )

    def items(self) -> DataFrame:
        """Return every item with its surrogate key ``item_id``, which starts at 1."""
        return self._items.read().select("item_id", *ITEM_COLUMNS)

    def facts(self) -> DataFrame:
        """Return one fact row per loaded row, with its ``item_id`` and ``load_id``."""
        return self._facts.read()

    def checkouts(self) -> DataFrame:
        """Join facts to items to reconstruct the wide checkout table."""
        return join_lookup(
            self.facts(), self.items(), ["item_id"], spread_by=FACT_COLUMNS
        ).select(*CSV_NAMES)

    def item_summary(self) -> DataFrame:
        """Return each item with the row count, checkout total and year range of its facts."""
        item_stats = (
            with_count(self.facts())
            .groupBy("item_id")
            .agg(
                count("*").alias("num_rows"),
                zeroifnull(F.sum("checkout_count")).alias("total_checkouts"),
                F.min("checkout_year").alias("min_year"),
                F.max("checkout_year").alias("max_year"),
            )
        )
        return self.items().join(item_stats, "item_id")

    @scratch_scope()
    def load(self, checkouts: DataFrame, load_id: int = 1) -> "Warehouse":
        """Load facts and append any new items. Reusing a ``load_id`` overwrites its facts, so reruns are idempotent.

        Raises ``DataCheckError`` unless the written facts and items reproduce the checksum of the input rows.
        """
        source_rows = ensure_min_partitions(checkouts).select(
            node_id(*ITEM_COLUMNS).alias("digest"), *FACT_COLUMNS
        )
        source_rows = materialize(source_rows, "digested-rows")
        self._add_items(
            checkouts.select(*ITEM_COLUMNS)
            .distinct()
            .withColumn("digest", node_id(*ITEM_COLUMNS))
        )

        facts = join_lookup(
            source_rows,
            self._items.read().select("digest", "item_id"),
            ["digest"],
            spread_by=FACT_COLUMNS,
        )
        facts = facts.select("item_id", *FACT_COLUMNS, lit(load_id).alias("load_id"))
        self._facts.overwrite_partitions(facts, dropping=[load_id])

        digests = self.items().select("item_id", node_id(*ITEM_COLUMNS).alias("digest"))
        written_items = materialize(digests, "item-digests")
        written_facts = self.facts().filter(col("load_id") == load_id)
        reconstructed = join_lookup(
            written_facts, written_items, ["item_id"], spread_by=FACT_COLUMNS
        )
        if (
            source_rows.select(_row_checksum()).first()
            != reconstructed.select(_row_checksum()).first()
        ):
            raise DataCheckError(
                f"The facts and items of load {load_id} do not give back its rows"
            )
        return self

    def _add_items(self, items: DataFrame) -> None:
        max_item_id = 0
        if self._items.exists():
            items = items.join(self._items.read(), "digest", "left_anti")
            max_item_id = self.items().agg(F.max("item_id")).first()[0] or 0
        block_id = expr(f"monotonically_increasing_id() DIV {ROWS_PER_BLOCK}")
        new_items = materialize(items.withColumn("block", block_id), "new-items")
        numbered_items = with_block_window_columns(
            new_items, [], ["digest"], {"place": lit(1)}
        )
        item_id = (col("place") + max_item_id).alias("item_id")
        partition_column = lit(max_item_id).cast("long").alias("ids_above")
        self._items.overwrite_partitions(
            numbered_items.select(item_id, *ITEM_COLUMNS, "digest", partition_column)
        )


def _row_checksum() -> Column:
    """Return an order-independent aggregate checksum that detects missing, added or modified rows."""
    return F.sum(
        xxhash64("digest", *FACT_COLUMNS, *map(isnull, FACT_COLUMNS)).cast(
            "decimal(38, 0)"
        )
    )
