"""Licence scan with a positional index of rare words.

The document frequency of every licence word is counted over all texts.  Each template (a short
phrase, or a longer notice with mandatory key phrases) is then indexed by its rarest words and
their positions.  A text is read once: each indexed word in it proposes the start that its
relative position implies.  A phrase is confirmed word by word.  A notice needs most of its
indexed words to agree on about the same start, and its mandatory key phrases there.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import common, license_notices

#: Rare words that index a notice; a phrase is indexed by its rarest word alone.
INDEXED_WORDS = 8
#: Share of a notice's indexed words that must agree on a start.
AGREEMENT = 0.6
#: Lower-cases A to Z and makes every other ASCII character that is no digit or letter a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: digits, a to z and all characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split()


class LicenseIndex:
    """Templates indexed by ``(rare word -> template, position)``.

    ``idf`` gives the inverse document frequency of the templates' words.
    """

    def __init__(self, phrases: list[tuple], notices: list[tuple], idf: dict[bytes, float]):
        self.templates, self.postings = [], defaultdict(list)
        for label, wording, *keys in [*phrases, *notices]:
            words = wording.encode().split()
            wanted = INDEXED_WORDS if keys else 1
            rare = sorted(set(words), key=lambda w: (-idf[w], w))[:wanted]
            number = len(self.templates)
            self.templates.append((label, words, [k.encode() for k in (keys[0] if keys else [])], len(rare)))
            for word in rare:
                self.postings[word].append((number, [i for i, w in enumerate(words) if w == word]))

    def matches(self, words: list[bytes]) -> list[tuple[str, bool, int, float]]:
        """Label, whether a phrase, first word and score of each licence in a text, in order."""
        found, votes = [], defaultdict(list)
        for at, word in enumerate(words):
            for number, places in self.postings.get(word, ()):
                label, wording, keys, _ = self.templates[number]
                for place in places if keys else places[:1]:
                    start = at - place
                    if keys:
                        votes[number].append((start, word))
                    elif start >= 0 and words[start : start + len(wording)] == wording:
                        found.append((label, True, start, 1.0))
        for number, starts in votes.items():
            found += self._notices(words, number, sorted(starts))
        return sorted(found, key=lambda m: (m[2], m[0], not m[1]))

    def _notices(self, words: list[bytes], number: int, starts: list[tuple[int, bytes]]) -> Iterator[tuple]:
        """Places of one notice where enough indexed words agree and the key phrases stand."""
        label, wording, keys, indexed = self.templates[number]
        drift, inside, first, free = len(wording) // 5 + 1, Counter(), 0, -len(words)
        for start, word in starts:
            inside[word] += 1
            while starts[first][0] < start - drift:
                inside[starts[first][1]] -= 1
                inside += Counter()  # forgets words whose count fell to zero
                first += 1
            begin = starts[first][0]
            if len(inside) < AGREEMENT * indexed or begin < free:
                continue
            passage = words[max(0, begin - drift) : start + len(wording) + drift]
            joined = b" " + b" ".join(passage) + b" "
            if all(b" " + key + b" " in joined for key in keys):
                free = begin + len(wording)
                yield label, False, max(0, begin), len(inside) / indexed


def word_frequencies(docs: DataFrame, vocabulary: set[bytes], text_col: str = "text") -> tuple[int, dict[bytes, int]]:
    """Number of rows, and of rows whose text holds each word of ``vocabulary``.

    The result has one entry per licence word at most, however large the table is.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in common.text_slices(batches, "text"):
            counts[b""] += batch.num_rows
            for text in common.utf8_texts(batch.column("text")):
                counts.update(vocabulary.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "docs"])

    texts = docs.select(F.col(text_col).alias("text"))
    totals = texts.mapInArrow(counted, "word binary, docs long").groupBy("word").agg(F.sum("docs")).collect()
    counts = {bytes(word): n for word, n in totals}
    return counts.pop(b"", 0), counts


def scan(
    docs: DataFrame,
    phrases: list[tuple] = license_notices.PHRASES,
    notices: list[tuple] = license_notices.NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Id, ``n_words`` and ``licenses`` of every row of ``docs``.

    ``licenses`` lists label, ``phrase`` (true for a short phrase), first word (from 0) and
    score of each place, ordered by first word.  A null or empty text has none; repeated rows
    are scanned each time; other columns are not read.
    """
    vocabulary = {word for _, wording, *_ in [*phrases, *notices] for word in wording.encode().split()}
    total, counts = word_frequencies(docs, vocabulary, text_col)
    index = LicenseIndex(phrases, notices, {w: math.log((1 + total) / (1 + counts.get(w, 0))) for w in vocabulary})
    place = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("score", pa.float64())])

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.text_slices(batches, "text"):
            texts = [words_of(text) for text in common.utf8_texts(batch.column("text"))]
            found = [[dict(zip(("label", "phrase", "first_word", "score"), m)) for m in index.matches(words)] for words in texts]
            columns = [batch.column("id"), pa.array(map(len, texts), pa.int64()), pa.array(found, pa.list_(place))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "licenses"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words long, licenses array<struct<label string, phrase boolean, first_word long, score double>>"
    return rows.mapInArrow(scanned, schema).withColumnRenamed("id", id_col)


def summary(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Places, range and labels of the phrases in each text, and labels and best score of all its licences."""
    base = F.filter("licenses", lambda m: m.phrase)

    def labels(places: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(places.label)), ",")

    return scanned.select(
        id_col,
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base.first_word).alias("first_word"),
        F.array_max(base.first_word).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )
