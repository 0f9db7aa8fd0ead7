"""Quality rules whose thresholds follow each language and source.

Texts are measured once.  A mergeable quantile sketch per language and source then summarises
every measure over all of its texts that pass the base rules, and a text is dropped when a
measure lies too far beyond the sketch's quantiles.

Word length and symbols spread around a middle: their fences stand ``FENCE`` interquartile ranges
and the measure's resolution beyond the quartiles.  Most texts repeat nothing, so the quartiles of
repetition say little: its fence is ``TAIL`` times what all but one percent of the texts stay below,
and the resolution.  Quantiles are drawn towards those of the whole language, from the merged
sketches of its sources, the more so the fewer texts a source has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm import common
from farebox.workspace import checkpointed

WHITE_SPACE, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Interquartile ranges between a quartile and its fence.
FENCE = 3.0
#: Times the 99th percentile that a repetition measure may reach.
TAIL = 2.0
#: A source's own quartiles weigh as much as those of its language when it has so many texts.
LANGUAGE_DOCS = 200
#: Each adaptive measure's resolution: a difference that counts as none, even where all texts
#: of a source agree.
RESOLUTION = {"word_length": 0.5, "symbols_per_word": 0.1, "dup_line_share": 0.1, "repeat_share": 0.1}
REPETITION = ("dup_line_share", "repeat_share")


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text.

    Words are parted by ASCII white space.  A repeated word stands in a window of three words
    that the text holds twice or more; the first such window counts too.
    """
    words = text.split()
    chars = len(text.translate(None, WHITE_SPACE).decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    found, repeated = Counter(windows), 0
    if len(found) < len(windows):
        counted = 0  # words before this position are counted already
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 3 - max(i, counted)
                counted = i + 3
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``lang``, ``source`` and ``COUNTS`` of every row; a null text counts as empty."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.text_slices(batches, "text"):
            counts = zip(*map(text_counts, common.utf8_texts(batch.column("text"))))
            columns = [pa.array(column, pa.int64()) for column in counts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["id", "lang", "source", *COUNTS])

    rows = docs.select(F.col(id_col).alias("id"), "lang", "source", F.col(text_col).alias("text"))
    schema = T.StructType([*rows.schema.fields[:3], *(T.StructField(name, T.LongType()) for name in COUNTS)])
    return rows.mapInArrow(counted, schema).withColumnRenamed("id", id_col)


def thresholds(passed: DataFrame, sketch_size: int = 400) -> DataFrame:
    """Lowest and highest accepted value of each measure, per language and source.

    ``passed`` holds the measures of the texts to learn from.  The sketches are KLL sketches of
    ``sketch_size`` (rank error under one percent).
    """
    sketches = passed.groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *(F.kll_sketch_agg_double(m, sketch_size).alias(m) for m in RESOLUTION))
    languages = sketches.groupBy(F.col("lang").alias("language")).agg(
        *(F.kll_merge_agg_double(m, sketch_size).alias(f"all_{m}") for m in RESOLUTION))
    both = sketches.join(languages, F.col("lang").eqNullSafe(F.col("language")))
    fences, own = [], F.col("docs") / (F.col("docs") + LANGUAGE_DOCS)

    def quantile(measure: str, rank: float) -> F.Column:
        of_source, of_language = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for name in (measure, f"all_{measure}"))
        return own * of_source + (1 - own) * of_language

    for measure, resolution in RESOLUTION.items():
        if measure in REPETITION:
            fences += [F.lit(0.0).alias(f"least_{measure}"), (TAIL * quantile(measure, 0.99) + resolution).alias(f"most_{measure}")]
            continue
        low, high = quantile(measure, 0.25), quantile(measure, 0.75)
        slack = FENCE * (high - low) + resolution
        fences += [(low - slack).alias(f"least_{measure}"), (high + slack).alias(f"most_{measure}")]
    return both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *fences)


def judged(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id, ``COUNTS``, ``base_failed`` and ``kept`` of every row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent
    of them repeated.  ``kept``: the text passes the base rules and lies within the thresholds
    of its language and source.  Null languages and sources form groups of their own; repeated
    rows are judged each time; other columns are not read.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counts = checkpointed(measured(docs, id_col, text_col).withColumn("base_failed", failed))
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    texts = counts.withColumns({
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / F.when(F.col("n_lines") > 0, F.col("n_lines")),
        "repeat_share": F.col("n_repeat_words") / words,
    })
    fences = thresholds(texts.where("NOT base_failed"))
    within = F.lit(True)
    for measure in RESOLUTION:
        within &= F.col(measure).between(F.col(f"least_{measure}"), F.col(f"most_{measure}"))
    own = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return texts.join(fences, own, "left").select(
        id_col, *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))
