"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of a letter after the ``ORDER - 1`` before it.
Counts live in sorted arrays of n-gram keys, found by binary search.  A text gets the language
whose model has the lowest cross-entropy per letter.

The rest of the labelled sample, which the counts do not use, calibrates a limit per language by
quantiles of what its passages cost.  A text beyond the limit is marked as rejected, since no
learned language explains it.  Each passage of a text counts at the cost of the language that
explains it best, so that texts that mix learned languages are not rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import common

ORDER = 4
DISCOUNT = 0.75
#: Probability of a letter that no model has seen.
UNSEEN = 1 / 65536
#: Letters of a passage.
PASSAGE = 128
#: What a text may cost beyond the median passage of its language before it is rejected, in
#: distances between that median and the 95th percentile.  Each text may cost as much again for
#: one passage, since a key or a name in it weighs the more, the shorter it is.
LIMIT = 5.0
SPACE = 32


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, folded to 16 bits, or a space for other characters."""
    table = np.full(0x110000, SPACE, np.uint16)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            low = ord(char.lower()[0])
            table[code] = (low if low < 65536 else low * 40503 >> 4 & 0xFFFF) or 1
    return table


def letter_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams that end at each letter or word gap, and where each text's keys begin.

    Runs of other characters become one space, and a text starts after a space.  An n-gram of
    ``ORDER`` letters is one 64-bit key, the last letter lowest.
    """
    decoded = [t.decode("utf-8", "replace") for t in texts]
    gap = " " * ORDER
    codes = np.frombuffer((gap + gap.join(decoded) + gap).encode("utf-32-le"), np.uint32)
    begins = ORDER + np.cumsum([0, *(len(t) + ORDER for t in decoded)])
    between = np.zeros(len(codes), bool)
    between[begins[:, None] - np.arange(1, ORDER + 1)] = True
    letters = letter_table()[codes]
    kept = (letters != SPACE) | between
    kept[1:] |= letters[:-1] != SPACE  # the first space after a word
    letters, inside = letters[kept].astype(np.uint64), kept & ~between
    keys = np.zeros(len(letters), np.uint64)
    for i in range(ORDER):
        keys[i:] |= letters[: len(letters) - i] << np.uint64(16 * i)
    return keys[~between[kept]], np.concatenate([[0], np.cumsum(inside)])[begins]


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted key in the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class CharacterModel:
    """Interpolated Kneser-Ney estimates from n-gram keys and their counts.

    ``levels`` has, for each order, sorted n-grams with their discounted share, and sorted
    contexts with the weight of the next lower order.
    """

    def __init__(self, keys: np.ndarray):
        grams, counts = np.unique(keys, return_counts=True)
        self.levels = []
        for order in range(ORDER, 0, -1):
            contexts, first, of = np.unique(grams >> np.uint64(16), return_index=True, return_inverse=True)
            totals = np.bincount(of, counts)
            follow = np.diff(np.append(first, len(grams)))
            share = np.maximum(counts - DISCOUNT, 0) / totals[of]
            self.levels.insert(0, (grams, share, contexts, DISCOUNT * follow / totals))
            # A lower order counts the distinct letters before an n-gram, not its occurrences.
            mask = np.uint64((1 << 16 * (order - 1)) - 1)
            grams, counts = np.unique(grams & mask, return_counts=True)

    def probability(self, keys: np.ndarray) -> np.ndarray:
        """Probability of the last letter of each key after the letters before it."""
        result = np.full(len(keys), UNSEEN)
        for order, (grams, share, contexts, weight) in enumerate(self.levels, 1):
            gram = keys & np.uint64((1 << 16 * order) - 1)
            at, known = _found(contexts, gram >> np.uint64(16))
            result *= np.where(known, weight[at], 1.0)
            at, known = _found(grams, gram)
            result += np.where(known, share[at], 0.0)
        return result


class LanguageModels:
    """The models of all languages, with every learned n-gram's costs in one sorted array."""

    def __init__(self, names: list[str], models: list[CharacterModel]):
        self.names, self.models = names, models
        self.keys = np.unique(np.concatenate([m.levels[-1][0] for m in models]))
        self.costs = self._costs(self.keys)
        #: Median and spread of what a passage of each language costs per letter.
        self.limits = np.tile([0.0, np.inf], (len(names), 1))

    def _costs(self, keys: np.ndarray) -> np.ndarray:
        return np.stack([-np.log(m.probability(keys)) for m in self.models], axis=1).astype(np.float32)

    def entropies(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Letters of each text, its cross-entropy per letter in every language, the costs of its
        passages in every language, and the number of the first passage of each text."""
        keys, begins = letter_keys(texts)
        at, known = _found(self.keys, keys)
        costs = np.zeros((len(keys) + 1, len(self.names)), np.float32)
        costs[:-1] = self.costs[at]
        if not known.all():
            rare, of = np.unique(keys[~known], return_inverse=True)
            costs[np.flatnonzero(~known)] = self._costs(rare)[of]
        letters = np.diff(begins)
        # A text without letters has one passage too, which is then cleared.
        first = np.concatenate([[0], np.cumsum(np.maximum(-(-letters // PASSAGE), 1))])
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        passages = np.add.reduceat(costs, begins[text] + (np.arange(first[-1]) - first[text]) * PASSAGE, axis=0, dtype=np.float64)
        passages[letters[text] == 0] = 0.0
        sums = np.add.reduceat(passages, first[:-1], axis=0)
        return letters, sums / np.maximum(letters, 1)[:, None], passages, first[:-1]

    def calibrate(self, texts: list[bytes], language: int) -> None:
        """Learns what whole passages of a language cost; texts without any leave it without a limit."""
        letters, _, passages, first = self.entropies(texts)
        whole = np.concatenate([np.arange(n // PASSAGE) + at for n, at in zip(letters, first)])
        if len(whole):
            median, most = np.quantile(passages[whole].min(axis=1) / PASSAGE, [0.5, 0.95])
            self.limits[language] = median, most - median

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence from 0 to 1 and whether rejected, for each text."""
        letters, entropy, passages, first = self.entropies(texts)
        best, some = entropy.argmin(axis=1), np.maximum(letters, 1)
        # Neighbouring letters depend on each other, so evidence grows more slowly than the text.
        odds = np.exp((entropy.min(axis=1)[:, None] - entropy) * np.sqrt(letters)[:, None])
        median, spread = self.limits[best].T
        least = np.add.reduceat(passages.min(axis=1), first) / some
        beyond = least > median + LIMIT * spread * (1 + PASSAGE / some)
        names = [self.names[i] if n else "und" for i, n in zip(best, letters)]
        return names, np.where(letters > 0, 1 / odds.sum(axis=1), 0.0), beyond | (letters == 0)


def learned(labelled: DataFrame, sample_chars: int = 600_000, lang_col: str = "lang", text_col: str = "text") -> LanguageModels | None:
    """Models fitted on a sample of about ``sample_chars`` characters per language.

    Distinct texts are drawn in the order of their hash, so reruns agree, and one at least of each
    language.  Rows without a language or text are left out; None if nothing is left.  What reaches
    the session is bounded by the number of languages times ``sample_chars`` and one text.
    """
    texts = labelled.select(F.col(lang_col).alias("part"), F.col(text_col).alias("text")).where("part IS NOT NULL AND length(text) > 0")
    drawn = defaultdict(set)
    for lang, text in common.text_sample(texts, sample_chars).collect():
        drawn[lang].add(text.encode())
    fitted = []
    for lang, rows in sorted(drawn.items()):
        rows = sorted(rows)
        if len(rows) < 10:  # parts of the few texts are held out, as there are no texts to spare
            rows = [t[len(t) * i // 10 : len(t) * (i + 1) // 10] for t in rows for i in range(10)]
        keys, _ = letter_keys([t for i, t in enumerate(rows) if i % 5])
        if len(keys):
            fitted.append((lang, CharacterModel(keys), rows[::5]))
    if not fitted:
        return None
    models = LanguageModels([lang for lang, *_ in fitted], [model for _, model, _ in fitted])
    for number, (*_, held) in enumerate(fitted):
        models.calibrate(held, number)
    return models


def _predictions(models: LanguageModels | None, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
    if models is None:
        return ["und"] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    return models.predict(texts)


def identified(docs: DataFrame, models: LanguageModels | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred``, ``score`` and ``rejected`` beside the id of every row of ``docs``.

    A text that is null or has no letter is ``und`` with score zero, and rejected; so is every
    text when nothing was learned.  Only the text is looked at; repeated rows give repeated
    results.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.text_slices(batches, "text"):
            names, scores, rejected = _predictions(shared.value, common.utf8_texts(batch.column("text")))
            columns = [batch.column("id"), pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score", "rejected"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean"
    return rows.mapInArrow(predicted, schema).withColumnRenamed("id", id_col)


def accepted(docs: DataFrame, models: LanguageModels | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is not rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.text_slices(batches, text_col):
            *_, rejected = _predictions(shared.value, common.utf8_texts(batch.column(text_col)))
            yield batch.filter(pa.array(~rejected))

    return docs.mapInArrow(kept, docs.schema)
