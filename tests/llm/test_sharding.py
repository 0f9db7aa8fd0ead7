"""Sharding: equal texts together, near equal bytes, gapless slots."""

import itertools
import zlib
from collections import defaultdict

import numpy as np

from farebox.llm import sharding


def test_largest_first_is_near_the_best_split():
    """Within 4/3 of the best of all splits, which longest processing time guarantees."""
    draw = np.random.default_rng(1)
    for _ in range(20):
        sizes = draw.integers(1, 50, 7).tolist()
        best = min(max(sum(s for s, p in zip(sizes, split) if p == k) for k in range(3)) for split in itertools.product(range(3), repeat=7))
        chosen = sharding.least_loaded(sizes, 3)
        assert max(sum(s for s, p in zip(sizes, chosen) if p == k) for k in range(3)) <= best * 4 / 3


def test_shards_of_documents(documents, odd_documents):
    draw = np.random.default_rng(2)
    texts = [f"text {i} " + "é" * int(n) for i, n in enumerate(draw.integers(0, 400, 600))]
    texts += ["copied text"] * 150 + [None, ""]
    docs = documents(enumerate(texts))
    found = sharding.sharded_documents(docs, 4)
    rows = found.collect()
    assert found.columns == ["doc_id", "size", "text_crc32", "shard", "slot"] and len(rows) == len(texts)
    loads, slots, shard_of = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shard_of[data].add(r.shard)
    assert set(loads) == set(range(4)) and max(loads.values()) - min(loads.values()) <= 450
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())
    assert all(len(shards) == 1 for shards in shard_of.values())
    again = sharding.sharded_documents(docs.repartition(5), 4)
    assert sorted(again.collect()) == sorted(rows)
    assert sorted(r.slot for r in sharding.sharded_documents(odd_documents, 1).collect()) == list(range(9))


def test_bundles_of_small_groups(documents, monkeypatch):
    """With few bundles, many small groups share them and a large one stands alone."""
    monkeypatch.setattr(sharding, "ITEMS", 64)
    docs = documents([(i, f"small {i}") for i in range(5000)] + [(9000 + i, "large group") for i in range(1200)])
    loads = defaultdict(int)
    for r in sharding.sharded_documents(docs, 4).collect():
        loads[r.shard] += r.size
    assert max(loads.values()) - min(loads.values()) < sum(loads.values()) / 64


def test_written_shards_and_empty_tables(spark, documents, no_documents, tmp_path):
    assert sharding.sharded_documents(no_documents).count() == 0
    docs = documents([(1, "a"), (2, "b"), (2, "b"), (3, None)]).withColumnRenamed("ids", "shard")
    sharding.write_shards(docs, str(tmp_path / "shards"), 2)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted((r.doc_id, r.text, r.source) for r in back.where("text IS NOT NULL").collect()) == [(1, "a", "a"), (2, "b", "a"), (2, "b", "a")]
    assert back.count() == 4 and back.select("shard").distinct().count() == 2
