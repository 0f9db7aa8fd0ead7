"""Mixing overlapping sources to target weights.

Equal texts count once, and are grouped by membership pattern: the set of sources that hold
them.  A min-cost flow routes each pattern's words to the quotas of its sources; every further
repetition of the same words costs more, so nothing is repeated while unused words can serve.
Each source then takes its share of a pattern's flow from the pattern's texts in seeded order, and
deals it evenly to its rows of each text.  No row is taken more than ``MOST_COPIES`` times.

Only one row per pattern reaches the session; texts stay in the cluster.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import common
from farebox.workspace import checkpointed

#: Bits of the seeded hash that make a bucket; texts are sorted within their bucket only.
BUCKET_BITS = 12

#: How often one row can be taken; targets are no higher, so this always suffices.
MOST_COPIES = 2


def text_size(text_col: str = "text") -> F.Column:
    """Number of words of a text, parted by ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def quotas(sizes: dict[str | None, int], weights: tuple = (3, 1, 2), share: float = 1.5, most: float = MOST_COPIES) -> dict[str | None, float]:
    """Target words of each source, ``share`` times all words in total.

    Sources ordered by code point, null last, take ``weights`` in turn.  No target exceeds
    ``most`` times its source's size; the excess goes to the others by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(ordered)}
    targets: dict[str | None, float] = {}
    rest, open_sources = share * sum(sizes.values()), set(ordered)
    while open_sources:
        unit = rest / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        targets |= {s: most * sizes[s] for s in full}
        rest -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def routed(patterns: dict[tuple, int], targets: dict, limits: dict[tuple, dict] | None = None) -> dict[tuple, dict]:
    """Words that each source takes of each pattern: a min-cost flow from patterns to their sources' quotas.

    ``patterns`` gives each set of sources its size, above zero.  The n-th repetition of a word
    costs n, so the cost is convex and the cheapest paths can be filled in order of repetition.
    ``limits`` bounds what each source takes of a pattern.
    """
    limits = limits or {pattern: dict.fromkeys(pattern, float("inf")) for pattern in patterns}
    members = defaultdict(list)
    for pattern in patterns:
        for source in pattern:
            members[source].append(pattern)
    need = {source: int(targets[source]) for source in members}
    flow: dict[tuple, dict] = {p: dict.fromkeys(p, 0) for p in patterns}
    # A pattern from which no open quota can be reached stays so, as quotas only fill up.
    serving, repetition = list(patterns), 0
    while serving:
        repetition += 1
        for pattern in list(serving):
            while (room := repetition * patterns[pattern] - sum(flow[pattern].values())) > 0:
                path = _augmenting(pattern, flow, need, members, limits)
                if not path:
                    serving.remove(pattern)
                    break
                # What a pattern on the path gives up at one source it sends to the next.
                amount = min([room, need[path[-1][1]], *(limits[p][s] - flow[p][s] for p, s in path), *(flow[p][s] for (_, s), (p, _) in zip(path, path[1:]))])
                for i, (p, source) in enumerate(path):
                    flow[p][source] += amount
                    if i:
                        flow[p][path[i - 1][1]] -= amount
                need[path[-1][1]] -= amount
    return flow


def _augmenting(start: tuple, flow: dict, need: dict, members: dict, limits: dict) -> list[tuple]:
    """Shortest list of (pattern, source) steps that brings words of ``start`` to an open quota."""
    begin = object()  # a source may be None
    came, queue = {}, deque([(start, begin)])
    while queue:
        pattern, last = queue.popleft()
        for source in pattern:
            if source in came or flow[pattern][source] >= limits[pattern][source]:
                continue
            came[source] = (pattern, last)
            if need[source] > 0:
                path, at = [], source
                while at is not begin:
                    path.append((came[at][0], at))
                    at = came[at][1]
                return path[::-1]
            queue.extend((other, source) for other in members[source] if flow[other][source] > 0)
    return []


def source_key(source: str | F.Column = "source") -> F.Column:
    """A source's name in hexadecimal, ``-`` for null."""
    return F.coalesce(F.hex(source), F.lit("-"))


def pattern_key(sources_col: str = "sources") -> F.Column:
    """The set of sources in an array, as text: hexadecimal names in order, ``-`` for null."""
    names = F.transform(sources_col, source_key)
    return F.array_join(F.array_sort(F.array_distinct(names)), ",")


def row_key(id_col: str = "doc_id") -> F.Column:
    """Identifies a row by its id, source and text, null or not."""
    return F.xxhash64(id_col, "source", "text")


def sized(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Id, ``source``, ``size`` and keys of every row of ``docs`` and its text, kept in the checkpoint folder."""
    keys = row_key(id_col).alias("row"), F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("key2")
    return checkpointed(docs.select(id_col, "source", text_size().alias("size"), *keys))


def source_sizes(sizes: DataFrame) -> dict[str | None, int]:
    """Words of each source: one entry per source."""
    return {row.source: row.words for row in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}


def distinct_rows(sizes: DataFrame) -> DataFrame:
    """``(row, source, key, key2, size)`` of the rows with words.

    Equal rows cannot be told apart, so they are taken together and count together.
    """
    return sizes.where("size > 0").groupBy("row", "source", "key", "key2").agg(F.sum("size").alias("size"))


def distinct_texts(rows: DataFrame) -> DataFrame:
    """``(key, key2, size, holders)``: each text, and of each source that holds it the number of rows and their size."""
    held = rows.groupBy("key", "key2", "source").agg(F.min("size").alias("size"), F.count(F.lit(1)).alias("n"))
    return held.groupBy("key", "key2").agg(F.max("size").alias("size"), F.array_sort(F.collect_list(F.struct("source", "size", "n"))).alias("holders"))


def _in_order(texts: DataFrame, by: str) -> DataFrame:
    """``texts`` with ``before``: the words of those that stand before in seeded order, per value of ``by``."""
    bucketed = texts.withColumn("bucket", F.shiftright("draw", 63 - BUCKET_BITS))
    buckets = bucketed.groupBy(by, "bucket").agg(F.sum("size").alias("words"))
    running = buckets.selectExpr(by, "bucket", f"sum(words) OVER (PARTITION BY {by} ORDER BY bucket) - words AS earlier")
    return bucketed.join(running, [by, "bucket"]).withColumn(
        "before", F.expr(f"earlier + sum(size) OVER (PARTITION BY {by}, bucket ORDER BY draw, key2) - size")).drop("bucket", "earlier")


def plan(sizes: DataFrame, targets: dict, seed: int = 1) -> DataFrame:
    """``(row, copies)``: the rows that the mix takes, and how often.

    The texts of a pattern stand in seeded order on a circle, and its sources take their words
    from it one after the other, so the copies of any two of its texts differ by one at most,
    except where a text has too few rows for that.
    """
    session = sizes.sparkSession
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "key2"), 1)
    rows = checkpointed(distinct_rows(sizes))
    texts = checkpointed(distinct_texts(rows).withColumn("pattern", pattern_key("holders.source")).withColumn("draw", place))
    totals = texts.groupBy("pattern").agg(F.first("holders.source").alias("sources"), F.sum("size").alias("size")).collect()
    held = texts.select("pattern", F.inline("holders")).groupBy("pattern", "source").agg(F.sum(F.col("size") * F.col("n")).alias("words"))
    limits: dict[str, dict] = defaultdict(dict)
    for r in held.collect():
        limits[r.pattern][r.source] = MOST_COPIES * r.words
    flow = routed({tuple(r.sources): r["size"] for r in totals}, targets, {tuple(r.sources): limits[r.pattern] for r in totals})
    shares = []
    for r in totals:
        begin = 0
        for source, amount in flow[tuple(r.sources)].items():
            shares.append((r.pattern, source, begin, begin + amount, r["size"]))
            begin += amount
    # Tables of a few rows per pattern are as small as what reached the session, so every task gets them.
    shares = F.broadcast(session.createDataFrame(shares, "pattern string, name string, begin long, end long, round long"))

    def passes(words: str) -> str:
        """How often the first so many words of the circle pass the middle of a text."""
        return f"(({words} - middle + round - 1) div round)"

    ordered = _in_order(texts, "pattern").withColumn("middle", F.expr("before + size div 2"))
    each = ordered.select("pattern", "key", "key2", "draw", "middle", F.inline("holders"))
    planned = each.join(shares.alias("shares"), (each.pattern == F.col("shares.pattern")) & F.col("source").eqNullSafe(F.col("name")))
    taken = planned.selectExpr(
        "key", "key2", "draw", "source", "size", "n", f"least({passes('end')} - {passes('begin')}, {MOST_COPIES} * n) AS copies")
    return _dealt(rows, _evened(_topped_up(checkpointed(taken), targets), targets))


def _missing(taken: DataFrame, targets: dict) -> dict[str | None, int]:
    """Words that each source still lacks, or has too many of if below zero."""
    sums = taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("words")).collect()
    return {r.source: int(targets[r.source]) - r.words for r in sums}


def _topped_up(taken: DataFrame, targets: dict) -> DataFrame:
    """``taken`` with more copies of texts that have rows left, where a source lacks words.

    Texts taken least often come first: all are raised to one level, and in seeded order some of
    them by one more.
    """
    missing = _missing(taken, targets)
    room = taken.where(F.col("copies") < MOST_COPIES * F.col("n")).groupBy("source", "copies", "n").agg(F.sum("size").alias("size")).collect()
    levels = []
    for source, words in missing.items():
        steps = [(r.copies, MOST_COPIES * r.n, r["size"]) for r in room if r.source == source]
        level = min((copies for copies, *_ in steps), default=0)
        while words > 0 and (raised := [(most, size) for copies, most, size in steps if copies <= level < most]):
            # Up to the next level at which a group of texts joins in or runs out of rows.
            reach = min([most for most, _ in raised] + [copies for copies, *_ in steps if copies > level]) - level
            one = sum(size for _, size in raised)
            rise = min(reach, words // one)
            level, words = level + rise, words - rise * one
            if rise < reach:
                break
        levels.append((source, level, max(words, 0)))
    levels = F.broadcast(taken.sparkSession.createDataFrame(levels, "name string, level long, rest long"))
    most = F.col("n") * MOST_COPIES
    raised = taken.join(levels, F.col("source").eqNullSafe(F.col("name"))).withColumn("copies", F.greatest("copies", F.least("level", most)))
    spare = (F.col("copies") == F.col("level")) & (F.col("copies") < most) & (F.col("rest") > 0)
    more = _in_order(raised.where(spare).withColumn("group", source_key()), "group").where("before + size div 2 < rest").select(
        F.col("key").alias("k"), F.col("key2").alias("k2"), F.col("source").alias("of"), F.lit(1).alias("more"))
    same = (F.col("key") == F.col("k")) & (F.col("key2") == F.col("k2")) & F.col("source").eqNullSafe(F.col("of"))
    return checkpointed(raised.join(more, same, "left").select(
        "key", "key2", "source", "size", "n", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies")))


def _evened(taken: DataFrame, targets: dict) -> DataFrame:
    """``taken`` with one text more or less where that brings a source nearer to its target."""
    session = taken.sparkSession
    missing = session.createDataFrame(list(_missing(taken, targets).items()), "name string, missing long")
    usual = taken.groupBy("source").agg(F.mode("copies").alias("usual")).select(F.col("source").alias("of"), "usual")
    fitting = taken.join(F.broadcast(missing), F.col("source").eqNullSafe(F.col("name"))).join(
        F.broadcast(usual), F.col("source").eqNullSafe(F.col("of"))).where(
        f"IF(missing > 0, copies <= usual AND copies < {MOST_COPIES} * n, copies >= usual AND copies > 0) AND size < 2 * abs(missing)")
    nearest = fitting.groupBy("source").agg(F.min(F.struct(F.expr("abs(abs(missing) - size)"), "key", "key2", F.signum("missing").cast("long").alias("change"))).alias("best"))
    changes = session.createDataFrame([(r.source, *r.best[1:]) for r in nearest.collect()], "of string, k long, k2 long, change long")
    same = (F.col("key") == F.col("k")) & (F.col("key2") == F.col("k2")) & F.col("source").eqNullSafe(F.col("of"))
    return taken.join(F.broadcast(changes), same, "left").select(
        "key", "key2", "source", "n", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies"))


def _dealt(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """``(row, copies)``: the copies of each text dealt evenly to the rows that hold it."""
    named = source_key().alias("source")
    numbered = common.numbered(rows.select("row", "key", "key2", named), ["key", "key2", "source"], "row")
    share = F.expr("copies div n + IF(number < copies % n, 1, 0)")
    found = numbered.join(taken.select("key", "key2", named, "n", "copies"), ["key", "key2", "source"])
    return found.select("row", share.alias("copies")).where("copies > 0")


def mixed_sizes(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What the mix takes of each row of ``docs``, beside its source's size and target.

    No row is taken more than ``MOST_COPIES`` times.  A null text has size zero and
    is never taken; rows with a null source form a source of their own; rows that repeat id,
    source and text are taken alike.
    """
    sizes = sized(docs, id_col)
    words = source_sizes(sizes)
    targets = quotas(words)
    chosen = sizes.join(plan(sizes, targets), "row", "left")
    names = [(source, words[source], float(targets[source])) for source in words]
    named = docs.sparkSession.createDataFrame(names, "name string, source_size long, target double")
    return chosen.join(F.broadcast(named), chosen.source.eqNullSafe(named.name)).select(
        id_col, "size", "source_size", "target", (F.coalesce("copies", F.lit(0)) * F.col("size")).alias("taken"), "source")


def mixed(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken."""
    sizes = sized(docs, id_col)
    planned = plan(sizes, quotas(source_sizes(sizes)))
    rows = docs.select(row_key(id_col).alias("key"), F.struct(*docs.columns).alias("doc"))
    # Hashing the small side spares sorting the texts.
    taken = rows.join(planned.hint("shuffle_hash"), F.col("key") == F.col("row"))
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")
