"""Fingerprints and groups against a brute-force version."""

import numpy as np
import pytest
import xxhash

from farebox.llm import simhash
from farebox.llm.components import connected_components


def brute_force(rows, radius=4):
    prints = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    near = np.array([[bin(a ^ b).count("1") <= radius for b in prints] for a in prints])
    groups = np.array([i for i, _ in rows])
    for _ in rows:
        groups = np.array([groups[n].min() for n in near])
    return {i: (p, g) for (i, _), p, g in zip(rows, prints, groups)}


@pytest.mark.parametrize("tile", [4096, 8])
def test_groups_match_brute_force(documents, monkeypatch, tile):
    """Also with tiles so small that every band value is spread over many tasks."""
    monkeypatch.setattr(simhash, "TILE", tile)
    draw = np.random.default_rng(5)
    base = [f"w{n}" for n in draw.integers(0, 900, 400)]
    rows = [(0, None), (1, ""), (2, "Two Words")]
    for i in range(3, 90):
        words = list(base) if i % 3 else [f"v{n}" for n in draw.integers(0, 900, 60)]
        words[int(draw.integers(0, len(words)))] = f"new{i}"
        rows.append((i, " ".join(words)))
    found = simhash.near_duplicates(documents(rows)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == brute_force(rows)


def test_odd_texts_and_one_document_of_each_group(odd_documents, no_documents):
    kept = simhash.without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 0 in ids and not ids & {1, 2, 8}
    assert simhash.without_near_duplicates(no_documents).count() == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(200).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(500, 501), (501, 501)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}
