"""Sharding of documents into parts of near equal size, copies of a text kept together.

Groups that must stay together go to shards by longest processing time: the largest first, each to
the shard that holds least, which a heap yields.  Only ``ITEMS`` items or so pass the heap, however
many groups there are: a group above that share of all bytes is an item of its own, and the many
smaller groups are dealt by their hash into as many bundles.  Shards then differ by about one
bundle, and every row finds its shard by two lookups in small tables.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import common
from farebox.workspace import checkpointed

#: Bundles of small groups; no more than this many groups can be large.
ITEMS = 1 << 15


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size: largest first, always to the least loaded shard, then the lowest number."""
    loads = [(0, shard) for shard in range(shards)]
    chosen = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, shard = heapq.heappop(loads)
        chosen[i] = shard
        heapq.heappush(loads, (load + sizes[i], shard))
    return chosen


def assigned(rows: DataFrame, group: F.Column, size: F.Column, shards: int = 16) -> DataFrame:
    """``rows`` with ``shard``, from 0; a column of that name is replaced.

    Rows with an equal ``group`` share a shard, and so do those where it is null.  ``size`` is a
    whole number above zero.
    """
    # Groups whose keys agree by chance stay together, which harms nothing.
    groups = checkpointed(rows.select(F.xxhash64(group).alias("group"), size.cast("long").alias("size")).groupBy("group").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod("group", F.lit(ITEMS))
    alone = F.col("size") * ITEMS > total
    items = groups.groupBy(alone.alias("alone"), F.when(alone, F.col("group")).otherwise(bundle).alias("item")).agg(
        F.sum("size").alias("size")).orderBy("alone", "item").collect()
    placed = list(zip(items, least_loaded([item["size"] for item in items], shards)))

    def table(of_alone: bool, key: str, shard: str) -> DataFrame:
        found = [(item.item, number) for item, number in placed if item.alone == of_alone]
        return F.broadcast(rows.sparkSession.createDataFrame(found, f"{key} long, {shard} int"))

    keyed = rows.select(F.struct(*(c for c in rows.columns if c != "shard")).alias("row"), F.xxhash64(group).alias("group")).withColumn("bundle", bundle)
    found = keyed.join(table(True, "group", "own"), "group", "left").join(table(False, "bundle", "shared"), "bundle", "left")
    return found.select("row.*", F.coalesce("own", "shared").alias("shard"))


def text_bytes(text_col: str = "text") -> F.Column:
    """UTF-8 bytes of a text plus one; a null text counts as an empty one."""
    return (F.octet_length(F.coalesce(text_col, F.lit(""))) + 1).cast("long")


def sharded_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` of every document; equal texts share a shard.

    ``slot`` numbers the documents of a shard from 0, in the order of a hash of their ids.
    A null text counts as an empty one.  Rows that repeat an id are documents of their own.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(id_col, text_bytes(text_col).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    placed = assigned(rows, F.col("text_key"), F.col("size"), shards).drop("text_key")
    return common.numbered(placed, ["shard"], id_col, "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 16, text_col: str = "text") -> None:
    """Writes ``docs`` with all columns as Parquet, in one folder ``shard=N`` per shard."""
    text = F.coalesce(text_col, F.lit(""))
    assigned(docs, text, text_bytes(text_col), shards).write.partitionBy("shard").parquet(path)
