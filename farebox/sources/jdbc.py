"""Copying tables to and from a relational database over JDBC.

The serving application reads silver from a database table.  ``write_jdbc`` replaces that
table with batched inserts over a bounded number of connections; ``read_jdbc`` reads it
back, optionally split into ranges of a numeric column read in parallel (rows whose split
column is null or outside the bounds still land in the first or last range, so no row is
lost or read twice).  Connection details and credentials are arguments and are never
logged or returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows per insert batch and the most connections a load may open at once.
BATCH_SIZE = 50_000
MAX_CONNECTIONS = 10


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict,
               batch_size: int = BATCH_SIZE, max_connections: int = MAX_CONNECTIONS) -> None:
    """Replaces ``table`` with the rows of ``df`` (batched inserts, bounded connections)."""
    (
        df.write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("numPartitions", max_connections)
        .jdbc(url, table, properties=properties)
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              split_column: str | None = None, lower: float | None = None,
              upper: float | None = None, partitions: int | None = None) -> DataFrame:
    """Reads a whole table; with ``split_column`` and bounds, in parallel ranges."""
    if split_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    if lower is None or upper is None or partitions is None:
        raise ValueError("a split column needs lower, upper and partitions")
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: ``source_rows``, ``target_rows`` and whether they match."""
    s = source.agg(F.count(F.lit(1)).alias("source_rows"))
    t = target.agg(F.count(F.lit(1)).alias("target_rows"))
    return s.select(
        "source_rows",
        t.select("target_rows").scalar().alias("target_rows"),
    ).withColumn("matches", F.col("source_rows") == F.col("target_rows"))
