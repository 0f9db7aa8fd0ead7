"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are fitted on a bounded sample: each node cuts its share of the sample at the median
of a random projection.  Every vector is then filed under its leaf in each tree.  A query
searches all trees through one shared priority queue, always opening the branch whose cuts it
crosses by the least, until it has opened enough leaves.  Spark joins queries and vectors by
leaf, in blocks of bounded size, and each block returns a query's nearest vectors by their
exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that the trees are fitted on, trees, and levels of a tree at most.
SAMPLE, TREES, LEVELS = 8192, 8, 6
#: Sampled vectors in a leaf at least.
LEAF_SAMPLE = 32
#: Share of all leaves that a query opens, and the least number of them.
OPENED, LEAST_OPENED = 0.16, 32
#: Vectors, and queries, that one block joins on average at most.
BLOCK = 4096


class Forest:
    """Random-projection trees of equal depth; node n has the children 2n+1 and 2n+2."""

    def __init__(self, sample: np.ndarray, seed: int = 1):
        self.levels = int(np.clip(np.log2(max(1, len(sample) / LEAF_SAMPLE)), 0, LEVELS))
        self.leaves = 1 << self.levels
        self.opened = min(TREES * self.leaves, max(LEAST_OPENED, int(OPENED * TREES * self.leaves)))
        self.planes = np.random.default_rng(seed).normal(size=(TREES, self.leaves - 1, sample.shape[1]))
        self.planes /= np.linalg.norm(self.planes, axis=2, keepdims=True)
        self.cuts = np.zeros((TREES, self.leaves - 1))
        for tree in range(TREES):
            node = np.zeros(len(sample), np.int64)
            for n in range(self.leaves - 1):
                here = np.flatnonzero(node == n)
                if len(here):
                    along = sample[here] @ self.planes[tree, n]
                    self.cuts[tree, n] = np.median(along)
                    node[here] = 2 * n + 1 + (along > self.cuts[tree, n])

    def filed(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree; leaves are numbered through all trees."""
        leaf = np.zeros((len(vectors), TREES), np.int64)
        for tree in range(TREES):
            above = vectors @ self.planes[tree].T > self.cuts[tree]
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.levels):
                node = 2 * node + 1 + above[np.arange(len(vectors)), node]
            leaf[:, tree] = node - (self.leaves - 1) + tree * self.leaves
        return leaf

    def searched(self, vectors: np.ndarray) -> np.ndarray:
        """The leaves that each vector opens as a query."""
        margins = np.einsum("tnd,vd->vtn", self.planes, vectors) - self.cuts
        opened = np.empty((len(vectors), self.opened), np.int64)
        for v, margin in enumerate(margins.tolist()):
            queue = [(0.0, tree, 0) for tree in range(TREES)]
            for place in range(self.opened):
                crossed, tree, node = heapq.heappop(queue)
                while node < self.leaves - 1:
                    by = margin[tree][node]
                    heapq.heappush(queue, (crossed + by * by, tree, 2 * node + 1 + (by <= 0)))
                    node = 2 * node + 1 + (by > 0)
                opened[v, place] = node - (self.leaves - 1) + tree * self.leaves
        return opened


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that take part.

    Left out are null and zero vectors, those with a null or non-finite component, and those of
    another length than most.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & F.exists(vector_col, lambda x: x != 0)).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length.length if length else 0))


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest rows found for each query row.

    ``is_query`` is a condition on the id column.  ``score`` is the Euclidean distance in double
    precision; ties go to the smaller id, and a row is no neighbour of its own.  Of equal
    vectors only the ``k + 1`` smallest ids are filed, since no query can return more of them.
    """
    rows = usable(vectors, id_col, vector_col)
    order = "row_number() OVER (PARTITION BY vector ORDER BY id)"
    filed = rows.distinct().withColumn("copy", F.expr(order)).where(F.col("copy") <= k + 1).select("id", "vector")
    queries = vectors.where(is_query).select(F.col(id_col).alias("id")).distinct().join(rows, "id").distinct()
    sample = filed.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    n_filed, n_queries = filed.count(), queries.count()
    forest = Forest(_matrix(sample["vector"]) if len(sample) else np.zeros((0, 1)))
    blocks = n_filed // (forest.leaves * BLOCK) + 1
    query_blocks = n_queries * forest.opened // (forest.leaves * TREES * BLOCK) + 1

    def by_leaf(leaves: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                    found = leaves(_matrix(part.column("vector")))
                    rows = part.take(pa.array(np.repeat(np.arange(part.num_rows), found.shape[1])))
                    yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), *rows.columns], ["leaf", "id", "vector"])

        return dealt

    schema = f"leaf long, id {rows.schema['id'].dataType.simpleString()}, vector array<double>"

    def dealt_to(count: int, others: int) -> tuple[F.Column, F.Column]:
        """A row's own block, and every block of the other side."""
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))

    own, other = dealt_to(blocks, query_blocks)
    vector_side = filed.mapInArrow(by_leaf(forest.filed), schema).withColumn("block", own).withColumn("query_block", other)
    own, other = dealt_to(query_blocks, blocks)
    query_side = queries.mapInArrow(by_leaf(forest.searched), schema).withColumn("query_block", own).withColumn("block", other)

    def ranked(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            points, ids = _matrix(held["vector"]), held["id"].to_pylist()
            names = np.array(ids, object)
            squares = (points**2).sum(axis=1)
            for name, point in zip(asked["id"].to_pylist(), _matrix(asked["vector"])):
                rough = squares - 2 * (points @ point)
                last = min(k, len(rough) - 1)
                # The rough order only has to hold the nearest; their distances are then exact.
                limit = np.partition(rough, last)[last]
                near = np.flatnonzero(rough <= limit + 1e-9 * (1 + abs(limit) + point @ point))
                exact = np.sqrt(((points[near] - point) ** 2).sum(axis=1)).tolist()
                best = sorted((d, i) for d, i in zip(exact, names[near]) if i != name)[:k]
                found += [(name, i, d) for d, i in best]
        columns = list(zip(*found)) or [[], [], []]
        kinds = [asked.schema.field("id").type, asked.schema.field("id").type, pa.float64()]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["query_id", "id", "score"])

    key = ["leaf", "block", "query_block"]
    kind = rows.schema["id"].dataType.simpleString()
    pairs = query_side.groupBy(*key).cogroup(vector_side.groupBy(*key)).applyInArrow(ranked, f"query_id {kind}, id {kind}, score double")
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score, id)")
    return pairs.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
