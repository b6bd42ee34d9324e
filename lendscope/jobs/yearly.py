"""Tables partitioned by checkout year, so that a merge rewrites only the affected partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lendscope.domain import YearRange
from lendscope.sources.stored import StoredTable

# One partition per year in this range. Null and out-of-range years share partition 0 to bound the partition count.
_PARTITION_YEARS = YearRange(2000, 2099)


def yearly_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table at ``path``, partitioned by the column that :func:`with_year_partition` adds."""
    return StoredTable(spark, path, partition_by=["year_partition"])


def with_year_partition(df: DataFrame) -> DataFrame:
    """Add a ``year_partition`` column derived from ``checkout_year``."""
    year = col("checkout_year")
    return df.withColumn(
        "year_partition", when(year.between(*_PARTITION_YEARS), year).otherwise(0)
    )


def affected_partitions_filter(batch: DataFrame) -> Column:
    """Return a predicate that selects the partitions in which the batch has rows."""
    partitions = (
        with_year_partition(batch).select("year_partition").distinct().collect()
    )
    return col("year_partition").isin([row.year_partition for row in partitions])
