"""Helpers shared by the text operators: batch slicing, Arrow columns and bounded samples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.workspace import checkpointed

#: Text bytes that one slice of an Arrow batch holds at most, unless a single text is longer.
SLICE_BYTES = 2_000_000


def text_slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``column`` holds about ``SLICE_BYTES``, to bound memory.

    A row is never cut: one very long text makes a slice of its own.
    """
    for batch in batches:
        first = size = 0
        for row, text in enumerate(batch.column(column)):
            length = len(text.as_buffer()) if text.is_valid else 0
            if size and size + length > SLICE_BYTES:
                yield batch.slice(first, row - first)
                first, size = row, 0
            size += length
        if batch.num_rows > first:
            yield batch.slice(first)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def text_sample(texts: DataFrame, chars: int) -> DataFrame:
    """Distinct ``(part, text)`` rows: of each part so many texts that they reach ``chars`` characters.

    Texts are taken in the order of their hash, so reruns agree.  A part has one text at least,
    and exceeds ``chars`` by less than its last text.
    """
    keyed = texts.select("part", F.xxhash64("text").alias("key"), F.length("text").alias("chars"))
    sizes = keyed.groupBy("part", "key").agg(F.max("chars").cast("long").alias("chars"))
    sizes = checkpointed(sizes.withColumn("place", F.expr("pmod(key, 1000000)")).withColumn("bucket", F.expr("place div 250")))
    # Whole buckets first, so that only the texts of the few that are needed are put in order.
    buckets = sizes.groupBy("part", "bucket").agg(F.sum("chars").alias("chars"))
    before = buckets.selectExpr("part", "bucket", "sum(chars) OVER (PARTITION BY part ORDER BY bucket) - chars AS before")
    needed = sizes.join(F.broadcast(before.where(F.col("before") < chars).drop("before")), ["part", "bucket"])
    taken = needed.selectExpr("part", "key", "sum(chars) OVER (PARTITION BY part ORDER BY place, key) - chars AS before")
    taken = F.broadcast(taken.where(F.col("before") < chars).drop("before"))
    return texts.withColumn("key", F.xxhash64("text")).join(taken, ["part", "key"], "left_semi").select("part", "text").distinct()


#: Parts of a group within which its rows are put in order to be numbered.
NUMBERED_PARTS = 1 << 12


def numbered(rows: DataFrame, by: list[str], id_col: str, name: str = "number") -> DataFrame:
    """``rows`` with a number from 0, without gaps, among those with equal ``by``, which are not null.

    Numbers follow a hash of the id, so reruns agree unless rows repeat an id.  Rows are ordered
    within small parts of their group only, so no task handles all rows of a group.
    """
    parts = checkpointed(rows.withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(NUMBERED_PARTS))))
    group = ", ".join(f"`{column}`" for column in by)
    before = parts.groupBy(*by, "part").agg(F.count(F.lit(1)).alias("n")).selectExpr(
        *by, "part", f"sum(n) OVER (PARTITION BY {group} ORDER BY part) - n AS earlier")
    places = parts.withColumn("place", F.expr(f"row_number() OVER (PARTITION BY {group}, part ORDER BY `{id_col}`)"))
    return places.join(before, [*by, "part"]).select(*rows.columns, (F.col("earlier") + F.col("place") - 1).alias(name))
