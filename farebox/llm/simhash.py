"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint has a bit for each of the 64 bits of its shingles' hashes: 1 where over
half of them are 1.  Texts whose fingerprints differ in ``radius`` bits or fewer are linked,
and linked texts form groups.

Comparison is exact and works in tiles.  Fingerprints are first made distinct, so copies cost
nothing.  ``radius + 1`` bands cut the 64 bits; two fingerprints within the radius agree on
one band at least, so only fingerprints sharing a band's value can be linked.  Those are cut
into tiles by population count, and every pair of tiles whose counts differ by the radius at
most is compared with numpy's exclusive-or and bit count; other pairs cannot hold a link.
Tiles have a bounded size, so one crowded band value is spread over many tasks.  Each
comparison returns a spanning forest of its links rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import common
from farebox.llm.components import connected_components
from farebox.workspace import checkpointed

#: Fingerprints of one band value that are compared in one go, on average.
TILE = 4096


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Eight bytes, highest bit first; zero for a text without words.

    Words are parted by ASCII white space and A to Z are lower-cased.  A shingle is
    ``shingle_words`` consecutive words joined by spaces, repeats included; a shorter text is
    one shingle.
    """
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = xxhash.xxh64_digest(joined, 42)
    else:
        starts = [0, *np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1).tolist()]
        digest = xxhash.xxh64_digest
        hashes = b"".join([digest(joined[a : b - 1], 42) for a, b in zip(starts, starts[shingle_words:])])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64) for part in np.array_split(rows, len(rows) // 65536 + 1))
    return np.packbits(2 * ones > len(rows)).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint long)`` of every row; a null text has fingerprint zero."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.text_slices(batches, "text"):
            prints = b"".join(fingerprint(text, shingle_words) for text in common.utf8_texts(batch.column("text")))
            values = pa.array(np.frombuffer(prints, ">i8").astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), values], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long"
    return rows.mapInArrow(hashed, schema)


def spanning_links(prints: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links of ``radius`` bits or fewer between two sets of fingerprints, as a spanning forest.

    ``left`` and ``right`` are positions in ``prints``.  Joining the returned pairs connects
    exactly the fingerprints that all links together connect.
    """
    ones = np.bitwise_count(prints).astype(np.int64)
    left, right = left[np.argsort(ones[left])], right[np.argsort(ones[right])]
    sorted_ones, label, links = ones[right], np.arange(len(prints)), []
    for start in range(0, len(left), 256):
        rows = left[start : start + 256]
        # Fingerprints whose population counts differ by more than the radius cannot be linked.
        first, end = np.searchsorted(sorted_ones, [ones[rows[0]] - radius, ones[rows[-1]] + radius + 1])
        columns = right[first:end]
        near = np.bitwise_count(prints[rows, None] ^ prints[None, columns]) <= radius
        for i in np.flatnonzero((near & (rows[:, None] != columns)).any(axis=1)):
            row, found = rows[i], columns[near[i]]
            groups, where = np.unique(label[found], return_index=True)
            for group, other in zip(groups, found[where]):
                if group != label[row]:
                    links.append((int(prints[row]), int(prints[other])))
                    label[label == group] = label[row]
    return links


def compared(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links found in batches of (band value, block pair, fingerprint, its block), sorted by the first three."""
    kept = None
    for batch in _with_end(batches):
        if batch is not None:
            part = np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
            kept = part if kept is None else np.concatenate([kept, part], axis=1)
        if kept is None or not kept.shape[1]:
            continue
        changes = np.flatnonzero((kept[:3, 1:] != kept[:3, :-1]).any(axis=0)) + 1
        ends = [*changes.tolist(), *([kept.shape[1]] if batch is None else [])]
        start, links = 0, []
        for end in ends:
            if end - start > 1:
                _, p, q = kept[:3, start]
                prints, block = kept[3, start:end].view(np.uint64), kept[4, start:end]
                links += spanning_links(prints, np.flatnonzero(block == p), np.flatnonzero(block == q), radius)
            start = end
        kept = kept[:, start:]
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints of ``prints`` as all links would."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    values = [F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << high - low) - 1)) for low, high in zip(edges, edges[1:])]
    cells = prints.select("fingerprint", F.posexplode(F.array(*values)).alias("band", "value")).select(
        "fingerprint", (F.col("value") * (radius + 1) + F.col("band")).alias("cell"))
    crowded = cells.groupBy("cell").count().where(F.col("count") > TILE).select(
        "cell", F.ceil(F.col("count") / TILE).cast("long").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    dealt = (
        cells.join(crowded, "cell", "left")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("cell", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"), "fingerprint", "block")
    )
    together = dealt.repartition("cell", "p", "q").sortWithinPartitions("cell", "p", "q")
    return together.mapInArrow(lambda batches: compared(batches, radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row of ``docs``.

    ``component_id`` is the smallest id that links reach, the row's own included.  Null, empty
    and white-space texts share fingerprint zero and are linked like any other.  A repeated row
    is returned each time; a row without an id belongs to the group of its fingerprint.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    members = connected_components(links(distinct.select("fingerprint"), radius))
    linked = members.join(distinct, members.node == distinct.fingerprint)
    named = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    groups = distinct.join(
        members.join(named, "component").select(F.col("node").alias("fingerprint"), "group_id"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group: that of the smallest id.

    Rows that repeat an id are one document; rows without an id stay.
    """
    groups = near_duplicates(docs, shingle_words, radius, id_col)
    gone = groups.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)


def hexadecimal(column: str) -> F.Column:
    """A 64-bit fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))
