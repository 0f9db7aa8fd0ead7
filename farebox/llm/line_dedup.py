"""Removal of lines that repeat across documents, exactly or but for one word.

The earliest occurrence of a line, by document id and line number, is kept.  Later occurrences
go, and so do lines within one word (replaced, missing or added) of an earlier line.

Near copies are found with a deletion neighbourhood: a line's variants are the line itself and
the line without each of its words, as hashed keys, and lines with an equal variant are
compared.  Two lines within one word of each other agree on their first or on their last half,
so only lines that share a half with another line emit variants; no pair is lost by that.

A variant's key adds up hashes of its words and their places in it.  Running totals over a line's
words give the keys of all its variants, so each costs the same for a line of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.workspace import checkpointed

#: Share of the words of each line that the other must have for both to be near copies; one word may differ.
LEAST_SIMILARITY = 0.8

#: Lines of a document at most, a power of two.
_LINES = 1 << 31

#: So many lines (about 50 MB of places) are sent to every task; more are joined by a shuffle.
SENT_LINES = 2_000_000


def lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(place, line)`` of every line that is not blank, without spaces around it.

    ``place`` orders all lines by document id and line number, counted from 0.
    """
    parts = F.transform(F.split(text_col, "\n"), lambda line: F.trim(line))
    numbered = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.posexplode(parts).alias("line_no", "line"))
    place = F.col("id").cast("decimal(20,0)") * F.lit(_LINES).cast("decimal(10,0)") + F.col("line_no")
    return numbered.where(r"line RLIKE '\\S'").select(place.cast("decimal(38,0)").alias("place"), "line")


def id_of(place: str) -> F.Column:
    return F.floor(F.col(place) / F.lit(_LINES).cast("decimal(10,0)")).cast("long")


def line_of(place: str) -> F.Column:
    return F.pmod(F.col(place), F.lit(_LINES).cast("decimal(38,0)")).cast("int")


def _words() -> F.Column:
    """Number of words of a line; they are parted by single spaces."""
    return F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1


def line_key() -> list[F.Column]:
    """128 bits that identify a line."""
    return [F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2")]


def half_keys() -> dict[str, F.Column]:
    """Keys of a line's halves, for partners of the same length and one word shorter or longer."""
    keys = {}
    for shorter in (0, 1):
        length = F.col("words") - shorter
        half = F.floor(length / 2).cast("int")
        for end, count in enumerate((half, -half)):
            part = F.call_function("substring_index", F.col("line"), F.lit(" "), count)
            keys[f"half{shorter}{end}"] = F.xxhash64(length, F.lit(end), part)
    return keys


def variants(lines: DataFrame) -> DataFrame:
    """``(place, position, variant, variant2)``: each line without one word, and whole at position -1."""
    words = lines.select("place", F.posexplode(F.split("line", " ")).alias("position", "word"))
    lanes = {}
    for lane in range(4):
        for name, at in (("own", F.col("position")), ("moved", F.col("position") - 1)):
            # Half a hash each, so that no total exceeds a long.
            half = F.shiftrightunsigned(F.xxhash64(F.lit(lane // 2), at, "word"), 32 * (lane % 2))
            lanes[f"{name}{lane}"] = half.bitwiseAND(F.lit((1 << 32) - 1))
    upto, line = "OVER (PARTITION BY place ORDER BY position)", "OVER (PARTITION BY place)"
    # Words behind the one left out move up by one place.
    without = [f"sum(own{i}) {upto} - own{i} + sum(moved{i}) {line} - sum(moved{i}) {upto} AS without{i}" for i in range(4)]
    totals = words.select("place", "position", *(c.alias(name) for name, c in lanes.items())).selectExpr(
        "place", "position", *without, *(f"sum(own{i}) {line} AS whole{i}" for i in range(4)))

    def keyed(position: F.Column, name: str) -> F.Column:
        keys = (F.xxhash64(F.lit(seed), *(f"{name}{i}" for i in range(4))).alias(key) for seed, key in enumerate(("variant", "variant2")))
        return F.struct(position.alias("position"), *keys)

    one = keyed(F.col("position"), "without")
    both = F.array(one, keyed(F.lit(-1), "whole"))
    return totals.select("place", F.inline(F.when(F.col("position") == 0, both).otherwise(F.array(one))))


def near_lines(every: DataFrame) -> DataFrame:
    """``(place, kept)``: first occurrences of lines within one word of an earlier line."""
    keyed = every.withColumn("words", _words()).where((F.col("words") - 1) / F.col("words") >= LEAST_SIMILARITY).select(*line_key(), "place", *(key.alias(name) for name, key in half_keys().items()))
    distinct = keyed.groupBy("key", "key2").agg(F.min("place").alias("place"), *(F.min(name).alias(name) for name in half_keys()))
    halves = distinct.select("place", F.explode(F.array(*half_keys())).alias("half"))
    number = F.xxhash64("place")

    def shared(rows: DataFrame, by: str) -> DataFrame:
        """The rows whose ``by`` occurs at two places or more."""
        found = rows.groupBy(by).agg(F.min(number).alias("a"), F.max(number).alias("b")).where("a <> b")
        return rows.join(found, by, "left_semi")

    candidates = checkpointed(shared(halves, "half").select("place").distinct())
    if candidates.count() <= SENT_LINES:
        candidates = F.broadcast(candidates)
    found = every.join(candidates, "place", "left_semi").dropDuplicates(["place"])
    alike = checkpointed(shared(variants(found), "variant"))
    shorter, whole, both = alike.where("position >= 0"), alike.where("position < 0"), ["variant", "variant2"]
    replaced = shorter.join(shorter.groupBy(*both, "position").agg(F.min("place").alias("kept")), [*both, "position"])
    added = shorter.join(whole.select(*both, F.col("place").alias("kept")), both)
    missing = whole.join(shorter.groupBy(*both).agg(F.min("place").alias("kept")), both)
    pairs = replaced.select("place", "kept").union(added.select("place", "kept")).union(missing.select("place", "kept"))
    return pairs.where("kept < place").groupBy("place").agg(F.min("kept").alias("kept"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line that goes: its id and ``line_no``, the earlier ``kept_id`` and ``kept_line``, ``near``.

    ``near`` is true where the earlier line differs by one word.  Spaces around a line do
    not count.  Null and empty texts have no lines that could go; rows
    without an id take no part; rows that repeat an id are one document.  Ids are integers.
    """
    every = lines(docs, id_col, text_col)
    occurrences = every.select(*line_key(), "place")
    firsts = occurrences.groupBy("key", "key2").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    near = near_lines(every).select(F.col("place").alias("first"), F.col("kept").alias("near"))
    kept = firsts.join(near, "first", "left").where("copies > 1 OR near IS NOT NULL")
    gone = occurrences.join(kept, ["key", "key2"]).where("near IS NOT NULL OR place <> first").withColumn("kept", F.coalesce("near", "first"))
    return gone.select(
        id_of("place").alias(id_col), line_of("place").alias("line_no"), id_of("kept").alias("kept_id"),
        line_of("kept").alias("kept_line"), F.col("near").isNotNull().alias("near")).distinct()


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated lines taken out of each text, all columns and other lines as they were.

    A text that loses its last word with them goes as a whole.
    """
    gone = repeated_lines(docs, id_col, text_col).groupBy(F.col(id_col).alias("id")).agg(F.collect_set("line_no").alias("gone"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id")).join(gone, "id", "left")
    parts = F.split(F.col("row")[text_col], "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "gone")
    text = F.array_join(F.transform(stay, lambda i: F.get(parts, i)), "\n")
    cut = rows.withColumn("cut", F.when(F.col("gone").isNotNull(), text)).where(r"cut IS NULL OR cut RLIKE '\\S'")
    return cut.select(*(
        F.coalesce("cut", F.col("row")[name]).alias(name) if name == text_col else F.col("row")[name].alias(name) for name in docs.columns))
