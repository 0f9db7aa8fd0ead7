"""The prefix tree against one built in plain Python, from made-up conversations."""

import hashlib

import numpy as np
import pytest

from farebox.llm import prefix_tree

SCHEMA = "conv_id long, depth int, role string, text string, node string"


def table(spark, talks):
    rows = [(c, d, *turn, "extra") for c, turns in talks.items() for d, turn in enumerate([(None, None), *turns])]
    return spark.createDataFrame(rows, SCHEMA)


def expected(talks):
    """Rows of all nodes, each from its members and the nodes below it."""
    members = {}
    for c, turns in talks.items():
        turns = [(role or "", text or "") for role, text in turns]
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((c, d == len(turns)))
    rows = []
    for node, who in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c, last in sorted(who) if last)
        rows.append((
            min(who)[0], len(node), min(members[node[:-1]])[0] if node else None, len(who),
            sum(len(n) == len(node) + 1 for n in subtree),
            sum(not any(m[:-1] == n and m for m in subtree) for n in subtree),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in subtree if n),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations: copies, shared openings, one without turns, null roles and texts."""
    draw = np.random.default_rng(3)
    texts = ["yes", "no no", "", None, "why is that so"]
    made = {c: [("ab"[d % 2], texts[draw.integers(5)]) for d in range(draw.integers(0, 6))] for c in range(10, 150)}
    made[5] = []
    made |= {c: [("a", "hello there"), ("b", "hi"), (None, None)] for c in range(200, 240)}
    return made


@pytest.mark.parametrize("counters", [1 << 23, 1, 64])
def test_tree_matches_plain_python(spark, talks, monkeypatch, counters):
    """With few counters nothing is screened out; the result stays."""
    monkeypatch.setattr(prefix_tree, "MOST_COUNTERS", counters)
    monkeypatch.setattr(prefix_tree, "BLOCK", 2)
    found = prefix_tree.prefix_tree(table(spark, talks).repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == expected(talks)


def test_small_trees(spark):
    long_talk = {7: [("a", f"turn {i}") for i in range(3000)], 3: []}
    rows = prefix_tree.prefix_tree(table(spark, long_talk)).collect()
    assert len(rows) == 3001 and {r.parent_conv_id for r in rows if r.depth > 1} == {7}
    assert [(r.conv_id, r.n_convs, r.n_leaves) for r in rows if r.depth == 0] == [(3, 2, 1)]
    only = prefix_tree.prefix_tree(table(spark, {4: []})).collect()
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_leaves) for r in only] == [(4, 0, None, 1)]
    assert prefix_tree.prefix_tree(table(spark, {}).limit(0)).count() == 0
