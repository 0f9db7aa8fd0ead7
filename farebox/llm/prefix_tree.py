"""Prefix tree of conversations: which openings they share, and what sharing them saves.

A node stands for a distinct sequence of first turns; its members are the conversations that begin
with it.  Every turn gets a digest of its conversation up to there, and a count-min sketch of all
digests screens them.  An estimate never lies below the true count, so an estimate of one proves
that a node has a single member, and its row is finished where it is.  Only digests that may be
shared are shuffled and grouped exactly: errors of the sketch cost time, but change no result.

What a node sums up over its subtree is first summed up along each conversation, from its end
backwards, and then over the node's members.  A node below is counted once, by its member of the
smallest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.source_mix import text_size
from farebox.workspace import checkpointed

#: Turns of a conversation that are summed up in one go.
BLOCK = 1024

#: Rows of the sketch.
SKETCH_ROWS = 4

#: Counters of a row: about four per digest, but no more than these, which bounds the sketch to 32 MB.
MOST_COUNTERS = 1 << 23

#: Counters that move from task to task in one piece.
PIECE = 1 << 16


def summed_along(rows: DataFrame, names: list[str], backwards: bool = False) -> DataFrame:
    """``rows`` with the columns ``names`` as running totals along each ``conv_id`` by ``depth``.

    Blocks of turns are totalled first, so a conversation of any length is spread over many tasks.
    """
    order = "DESC" if backwards else "ASC"
    blocked = rows.withColumn("block", F.floor(F.col("depth") / BLOCK))
    before = blocked.groupBy("conv_id", "block").agg(*(F.sum(n).alias(n) for n in names)).selectExpr("conv_id", "block", *(
        f"sum({n}) OVER (PARTITION BY conv_id ORDER BY block {order}) - {n} AS {n}_before" for n in names))
    within = blocked.withColumns({n: F.expr(f"sum({n}) OVER (PARTITION BY conv_id, block ORDER BY depth {order})") for n in names})
    return within.join(before, ["conv_id", "block"]).select(
        *((F.col(c) + F.col(f"{c}_before")).alias(c) if c in names else c for c in rows.columns))


def prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, node, parent, words, last)`` of every turn; ``node`` and ``parent`` are digests.

    Hashes of (depth, role, text) add up along a conversation, so a running total identifies a
    prefix, and taking the turn's own hash off gives its parent.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    hashes = {f"own{i}": F.when(F.col("depth") > 0, F.xxhash64(F.lit(i), "depth", *said)).otherwise(0).cast("decimal(38,0)") for i in (0, 1)}
    own = checkpointed(turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, text_size()).otherwise(0).alias("words"), *(h.alias(name) for name, h in hashes.items())))
    chained = summed_along(own.withColumns({"sum0": F.col("own0"), "sum1": F.col("own1")}), ["sum0", "sum1"])

    def digest(depth: Column, *sums: Column) -> Column:
        return F.struct(*(F.xxhash64(F.lit(i), depth, *sums).alias(name) for i, name in enumerate("ab")))

    node = digest(F.col("depth"), F.col("sum0"), F.col("sum1"))
    parent = digest(F.col("depth") - 1, F.col("sum0") - F.col("own0"), F.col("sum1") - F.col("own1"))
    lengths = own.groupBy("conv_id").agg(F.max("depth").alias("length"))
    return chained.join(lengths, "conv_id").select(
        "conv_id", "depth", node.alias("node"), F.when(F.col("depth") > 0, parent).alias("parent"), "words",
        (F.col("depth") == F.col("length")).alias("last"))


def cells(digests: pa.StructArray, counters: int) -> np.ndarray:
    """The counter of each digest in each row of the sketch."""
    a, b = (digests.field(name).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64) for name in "ab")
    rows = np.arange(SKETCH_ROWS, dtype=np.uint64)[:, None]
    return ((a + rows * b) % np.uint64(counters)).astype(np.int64)


def sketched(nodes: DataFrame, counters: int) -> np.ndarray:
    """Count-min sketch of the digests ``node``; counters stop at 2, since only one or more matters."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SKETCH_ROWS * counters, np.uint8)
        for batch in batches:
            places = cells(batch.column("node"), counters) + np.arange(SKETCH_ROWS)[:, None] * counters
            found, times = np.unique(places, return_counts=True)
            table[found] = np.minimum(table[found] + times, 2)
        yield from pieces({i: table[i * PIECE : (i + 1) * PIECE] for i in range(-(-len(table) // PIECE))})

    def pieces(tables: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for number, table in tables.items():
            if table.any():
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([table.tobytes()])], ["piece", "counts"])

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("piece").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.frombuffer(counts, np.uint8)
                tables[number] = np.minimum(tables[number] + counts, 2) if number in tables else counts
        yield from pieces(tables)

    schema = "piece long, counts binary"
    sketch = np.zeros(SKETCH_ROWS * counters, np.uint8)
    for row in nodes.select("node").mapInArrow(counted, schema).repartition("piece").mapInArrow(added, schema).toLocalIterator():
        sketch[row.piece * PIECE : row.piece * PIECE + len(row.counts)] = np.frombuffer(row.counts, np.uint8)
    return sketch.reshape(SKETCH_ROWS, counters)


def screened(rows: DataFrame) -> DataFrame:
    """``rows`` with ``shared`` and ``parent_shared``: false where a digest surely occurs once."""
    counters = min(MOST_COUNTERS, 1 << (4 * rows.count() + PIECE).bit_length())
    sketch = sketched(rows, counters)

    def estimated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = []
            for name in ("node", "parent"):
                estimate = np.take_along_axis(sketch, cells(batch.column(name), counters), axis=1).min(axis=0)
                flags.append(pa.array((estimate > 1) & batch.column(name).is_valid().to_numpy(zero_copy_only=False)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *flags], [*batch.schema.names, "shared", "parent_shared"])

    flags = [T.StructField(name, T.BooleanType()) for name in ("shared", "parent_shared")]
    return rows.mapInArrow(estimated, T.StructType([*rows.schema, *flags]))


def id_list_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of the ids of each node, ascending and joined by commas.

    Ids pass by in order, so a node with very many of them needs no more memory than others.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            keys = np.stack([batch.column("node").field(name).to_numpy() for name in "ab"], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            ids = batch.column("conv_id").to_pylist()
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                joined = ",".join(map(str, ids[start:end])).encode()
                key = tuple(keys[start].tolist())
                if key == node:
                    state.update(b"," + joined)
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(joined)
            yield found(done)
        if state:
            yield found([(node, state.hexdigest())])

    def found(done: list) -> pa.RecordBatch:
        nodes = pa.array([{"a": a, "b": b} for (a, b), _ in done], pa.struct({"a": pa.int64(), "b": pa.int64()}))
        return pa.RecordBatch.from_arrays([nodes, pa.array([digest for _, digest in done], pa.string())], ["node", "ends_sha256"])

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(hashed, "node struct<a:long,b:long>, ends_sha256 string")


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per node: its smallest member ``conv_id``, ``depth``, ``parent_conv_id`` and its sums.

    ``turns`` has ``conv_id`` (a whole number), ``depth``, ``role`` and ``text``.  Turns count from 1 without gaps;
    one row of depth 0 stands for the conversation itself, which may have no turn.  The root, of
    depth 0, has all conversations as members.  A null role or text counts as an empty one.

    ``n_convs`` counts members, ``n_children`` the nodes one turn deeper, ``n_leaves`` the childless
    nodes of the subtree.  ``saved_tokens`` adds up, over the subtree, the words of each node's last
    turn times its members but one.  ``ends_sha256`` identifies the members that end at the node.
    """
    rows = checkpointed(screened(prefixes(turns)))
    alone, maybe = rows.where("NOT shared"), rows.where("shared")
    nodes = checkpointed(maybe.groupBy("node").agg(
        F.min("conv_id").alias("first_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("n_ends"),
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("parent_shared").alias("parent_shared")))

    # A turn is saved by every member but the first; a leaf counts for its first member.
    first = F.col("conv_id") == F.col("first_id")
    inner = maybe.join(nodes.select("node", "first_id", "n_convs", "n_ends"), "node").select(
        "conv_id", "depth", "node", F.when(first, 0).otherwise(F.col("words")).alias("saved_tokens"),
        (first & F.col("last") & (F.col("n_convs") == F.col("n_ends"))).cast("long").alias("n_leaves"))
    tails = alone.where("last").select("conv_id", "depth", F.lit(None).cast(rows.schema["node"].dataType).alias("node"),
                                       F.lit(0).cast("long").alias("saved_tokens"), F.lit(1).cast("long").alias("n_leaves"))
    below = summed_along(inner.union(tails), ["saved_tokens", "n_leaves"], backwards=True).where("node IS NOT NULL").groupBy("node").agg(
        F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))
    children = nodes.select("parent", "parent_shared").union(alone.select("parent", "parent_shared")).where("parent_shared").groupBy(
        F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nothing = F.sha2(F.lit(""), 256)
    grouped = nodes.join(below, "node").join(children, "node", "left").join(id_list_digests(maybe.where("last")), "node", "left").select(
        F.col("first_id").alias("conv_id"), "depth", "parent", "parent_shared", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
    one = F.lit(1).cast("long")
    finished = alone.select(
        "conv_id", "depth", "parent", "parent_shared", one.alias("n_convs"), F.when(F.col("last"), 0).otherwise(one).alias("n_children"),
        one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"))

    # Below a node with a single member there is no other one, so only the rest look their parent up.
    every = grouped.union(finished)
    parents = nodes.select(F.col("node").alias("parent"), F.col("first_id").alias("parent_conv_id"))
    below_shared = every.where("parent_shared").join(parents, "parent")
    others = every.where("NOT parent_shared").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return below_shared.select(columns).union(others.select(columns))
