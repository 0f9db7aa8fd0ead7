"""Mining of collocations: phrases that occur together more often than their parts suggest.

Every task counts the phrases of its texts in weighted automata.  These are cut at common bounds in
the order of phrases, and each range of phrases is added up on its own, so a word that begins very
many phrases is spread over many ranges.  Rare phrases then go: no part of a frequent phrase is
rarer than the phrase.  The counts of parts are read by composing them with the automaton of their
range.

The language is the first symbol of every phrase, so its count is that of all words.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import common
from farebox.llm.count_automaton import CountAutomaton, added_up, united
from farebox.workspace import checkpointed

#: Words that a task counts in one automaton.
COUNTED_WORDS = 500_000

#: Characters of text whose phrases make up one range, about, and of which so many are read to set its bounds.
RANGE_CHARS, BOUND_CHARS = 4_000_000, 20_000

#: A mark between pieces of text, which no phrase crosses; the byte occurs in no UTF-8 text.
BREAK = b"\xff"
_BREAKS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _BREAKS, bytes(range(97, 123)) + BREAK * len(_BREAKS))


def pieces(text: bytes) -> list[bytes]:
    """Lower-case words of a text, parted by spaces and tabs, with a ``BREAK`` at each sign that ends a piece."""
    return text.translate(_PLAIN).replace(BREAK, b" \xff ").split()


def counted(batches: Iterable[pa.RecordBatch], longest: int) -> Iterator[CountAutomaton]:
    """Automata that together count all phrases of up to ``longest`` words in batches of (lang, text)."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    words, langs, lengths = array("i"), array("i"), array("i")

    def automaton() -> CountAutomaton:
        ordered = sorted(number)
        rank = np.empty(len(ordered), np.int64)
        rank[[number[word] for word in ordered]] = np.arange(len(ordered))
        said = rank[np.frombuffer(words, np.int32)]
        in_piece = said != rank[number[BREAK]]
        place = np.flatnonzero(in_piece)
        language = np.repeat(rank[np.frombuffer(langs, np.int32)], np.frombuffer(lengths, np.int32))[place]
        layers, previous = [(np.zeros(len(place), np.int64), language, 1)], np.arange(len(place))
        for n in range(longest):
            if n:  # a text ends with a break, so there is a next mark to look at
                previous = np.flatnonzero(in_piece[place + n])
                place = place[previous]
            layers.append((previous, said[place + n], 1))
        return added_up(ordered, layers)

    for batch in common.text_slices(batches, "text"):
        for lang, text in zip(common.utf8_texts(batch.column("lang")), common.utf8_texts(batch.column("text"))):
            before = len(words)
            words.extend(map(number.__getitem__, [*pieces(text), BREAK]))
            langs.append(number[lang])
            lengths.append(len(words) - before)
        if len(words) >= COUNTED_WORDS:
            yield automaton()
            number.clear()
            words, langs, lengths = array("i"), array("i"), array("i")
    if words:
        yield automaton()


def range_bounds(docs: DataFrame, longest: int) -> list[tuple[bytes, ...]]:
    """Phrases that part all phrases into ranges of about equal size.

    They come from a random sample of texts, so ranges differ in size; results do not depend on them.
    """
    ranges = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // RANGE_CHARS + 1
    if ranges == 1:
        return []

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for automaton in counted(batches, longest):
            yield pa.RecordBatch.from_arrays([pa.array([phrase for phrase, _ in automaton.phrases()], pa.list_(pa.binary()))], ["phrase"])

    sample = docs.sample(BOUND_CHARS / RANGE_CHARS, seed=1).mapInArrow(listed, "phrase array<binary>")
    firsts = sample.repartitionByRange(ranges, "phrase").groupBy(F.spark_partition_id()).agg(F.min("phrase").alias("phrase")).collect()
    return sorted(tuple(map(bytes, row.phrase)) for row in firsts)[1:]


def frequent_phrases(docs: DataFrame, bounds: list[tuple[bytes, ...]], longest: int, least: int) -> DataFrame:
    """``(range, automaton)``: the phrases of each range that occur ``least`` times or more."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for automaton in counted(batches, longest):
            parts = [(number, part.to_bytes()) for number, part in automaton.cut(bounds)]
            yield pa.RecordBatch.from_pylist([{"range": number, "automaton": data} for number, data in parts], schema)

    def joined(table: pa.Table) -> pa.Table:
        automata = [CountAutomaton.from_bytes(data) for data in table.column("automaton").to_pylist()]
        data = united(automata).frequent(least).to_bytes()
        return pa.Table.from_pylist([{"range": table.column("range")[0].as_py(), "automaton": data}], schema)

    schema = pa.schema([("range", pa.int32()), ("automaton", pa.binary())])
    columns = "range int, automaton binary"
    return checkpointed(docs.mapInArrow(cut, columns).groupBy("range").applyInArrow(joined, columns))


def part_counts(parts: DataFrame, automata: DataFrame, bounds: list[tuple[bytes, ...]]) -> DataFrame:
    """``(lang, part, count)`` of the phrases ``(lang, part)``, read from the automaton of their range."""

    def symbols(table: pa.Table | pa.RecordBatch) -> list[tuple[bytes, ...]]:
        langs, texts = (common.utf8_texts(table.column(name)) for name in ("lang", "part"))
        return [(lang, *text.split(b" ")) for lang, text in zip(langs, texts)]

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = pa.array([bisect_right(bounds, phrase) for phrase in symbols(batch)], pa.int32())
            yield pa.RecordBatch.from_arrays([ranges, *batch.columns], ["range", "lang", "part"])

    def composed(asked: pa.Table, automaton: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({"lang": pa.array([], pa.string()), "part": pa.array([], pa.string()), "count": pa.array([], pa.int64())})
        counts = CountAutomaton.from_bytes(automaton.column("automaton")[0].as_py()).composed(symbols(asked))
        return pa.table({"lang": asked.column("lang"), "part": asked.column("part"), "count": counts})

    asked = parts.select("lang", "part").mapInArrow(placed, "range int, lang string, part string")
    return asked.groupBy("range").cogroup(automata.groupBy("range")).applyInArrow(composed, "lang string, part string, count long")


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, longest: int = 3, contained_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase has 2 to ``longest`` words, stands within a piece of text and occurs ``least`` times or
    more, ``a`` times in all.  Cut in two, its parts occur ``l`` and ``r`` times; ``score`` is
    ``a * a / (l * r)`` in millionths, rounded down, at the cut where that is lowest.  ``n`` counts all
    words of the language.  A phrase goes if a longer one around it occurs ``contained_percent`` of
    its times or more.  Texts without a language are those of ``und``; null texts are empty.
    """
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    bounds = range_bounds(rows, longest)
    automata = frequent_phrases(rows, bounds, longest, least)

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("automaton").to_pylist():
                found = [(lang, b" ".join(words), len(words), count) for (lang, *words), count in CountAutomaton.from_bytes(data).phrases()]
                columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.binary()).cast(pa.string()) for c in columns[:2]), pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int64())],
                    ["lang", "phrase", "words", "a"])

    every = checkpointed(automata.mapInArrow(listed, "lang string, phrase string, words int, a long"))
    totals = every.where("words = 0").select("lang", F.col("a").alias("n"))
    candidates = every.where("words > 1").withColumn("parts", F.split("phrase", " "))

    inner = "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(parts, i, n), ' '))))"
    around = candidates.where("words > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), F.col("a").alias("around"))
    contained = around.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = candidates.join(contained, ["lang", "phrase"], "left").where(
        f"around IS NULL OR CAST(around AS DECIMAL(20,0)) * 100 < CAST(a AS DECIMAL(20,0)) * {contained_percent}")

    cuts = kept.select("lang", "phrase", "a", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).selectExpr(
        "lang", "phrase", "a", "k", "array_join(slice(parts, 1, k), ' ') AS first", "array_join(slice(parts, k + 1, size(parts)), ' ') AS rest")
    parts = cuts.select("lang", F.explode(F.array("first", "rest")).alias("part")).distinct()
    counts = checkpointed(part_counts(parts, automata, bounds))
    both = cuts.join(counts.select("lang", F.col("part").alias("first"), F.col("count").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("part").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    scored = both.withColumns({"over": a * a * 1_000_000, "under": l * r}).withColumn("score", F.expr("over div under"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    # Each share of a language yields its own best first, so no task ranks a whole language.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = "ORDER BY score DESC, a DESC, phrase"
    shared = best.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(shares)))
    first = shared.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang, share {order})")).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang {order})")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
