"""Secret scan: known patterns, and a linear-chain conditional random field for the rest.

The field tags every token of a text as the begin of a secret, inside one, or outside.  Its
features are the token's shape (length, kinds of characters, changes between them), the words
around it, and how much of the text looks like code.  It is trained on a bounded sample whose
labels come from the known patterns, by the likelihood of whole label sequences, and decoded
by Viterbi.

Most tokens are plain words that no labelling of their neighbours could make a secret.  Where a
token's scores prove that, the chain is cut, and only the short runs between such tokens are decoded;
the result is the same as over the whole chain.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import common

#: Kinds of known secrets, in the order that ties at one start take; ``learned`` ones come last.
KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Finds the texts with a known secret; an assigned value has 8 characters at least.
ANY_KNOWN = f"{ACCESS.pattern}|{HEX.pattern}|(?i:{ASSIGN.pattern.removesuffix('+)')}{{8,}}))"
#: Every match of ``ASSIGN`` holds one of these, in lower case.
ASSIGN_HINTS = ("passw", "secret", "token", "key")

BEGIN, INSIDE, OUTSIDE = range(3)
#: Tokens of a training sequence, and plain sequences for each one around a secret.
WINDOW, PLAIN = 24, 6
#: Letters of a long word.
LONG_WORD = 10

#: Buckets of word hashes and of shapes; each ends with one for a place beyond the text.
WORDS, SHAPES = (1 << 12) + 1, 10 * 8 * 4 + 1
#: Features of a token: name, distance of the token they look at, and buckets.
FEATURES = [("shape", d, SHAPES) for d in (-1, 0, 1)] + [("word", d, WORDS) for d in (-3, -2, -1, 1)] + [("turns", 0, 5), ("file", 0, 16)]

#: Kind of each ASCII character: 0 white space, 1 sign, 2 lower case, 3 upper case, 4 digit.
#: The last entry stands for all characters beyond ASCII.
_KIND = np.array([0 if c in " \t\n\v\f\r" else 4 if c.isdigit() else 3 if c.isupper() else 2 if c.islower() else 1 for c in map(chr, range(127))] + [2], np.int8)


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each match of the known patterns, by start and kind."""
    spans = [("access", *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_values(text: str) -> list[tuple[int, int]]:
    """The secret part of each known match, as the field should tag it."""
    return [(ASSIGN.match(text, a, b).start(2) if kind == "assign" else a, b) for kind, a, b in known_secrets(text)]


class Tokens:
    """Tokens of several texts: runs of letters and digits, and single signs.

    ``start`` and ``end`` are code points within the token's own text, ``text`` is its number,
    and ``features`` has the token's row of the weight table for each of ``FEATURES``.
    """

    def __init__(self, texts: list[str]):
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        kind = _KIND[np.minimum(codes, 127)]
        sign, word = kind == 1, kind >= 2
        first, last = sign | word, sign | word
        first[1:] &= ~(word[1:] & word[:-1])
        last[:-1] &= ~(word[1:] & word[:-1])
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Number of the first token of each text, and of all tokens at the end.
        self.bounds = np.searchsorted(start, begins)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.start, self.end = start - begins[self.text], end - begins[self.text]
        self.features = np.zeros((len(FEATURES), len(start)), np.int32)
        if len(start):
            self._describe(codes, kind, start, end)

    def _describe(self, codes: np.ndarray, kind: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        signs = np.add.reduceat(np.append(end - start == 1, False), self.bounds[:-1], dtype=np.int32) / np.maximum(np.diff(self.bounds), 1)
        like_code = np.minimum(signs * 16, 7).astype(np.int32)[self.text]
        shapes = _shapes(kind, start, end)
        values = {"shape": shapes, "turns": shapes % 4, "word": _words(codes, start, end), "file": like_code * 2 + (end - start >= 8)}
        offset = 0
        for row, (name, distance, buckets) in zip(self.features, FEATURES):
            count = abs(distance)
            if distance < 0:
                row[count:] = values[name][:-count]
                beyond = self.bounds[:-1, None] + np.arange(count)
            else:
                row[: len(row) - count] = values[name][count:]
                beyond = self.bounds[1:, None] - 1 - np.arange(count)
            row[beyond[(beyond >= 0) & (beyond < len(row))]] = buckets - 1
            row += offset
            offset += buckets


def _shapes(kind: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Length, kinds of characters and changes between them of each token, as one number."""
    kinds = np.bitwise_or.reduceat(np.array([0, 0, 1, 2, 4], np.int8)[kind], start).astype(np.int32)
    changes = np.zeros(len(kind), np.int32)
    np.cumsum(kind[1:] != kind[:-1], out=changes[1:])
    turns = np.minimum((changes[end - 1] - changes[start] + 1) // 2, 3)
    size = np.repeat(np.arange(10, dtype=np.int32), [2, 2, 3, 3, 4, 4, 6, 8, 16, 1])[np.minimum(end - start, 48)]
    return (size * 8 + kinds) * 4 + turns


def _words(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each token, from its length and its first and last four characters in either case."""
    low, mixed = codes | 32, (end - start).astype(np.uint32)
    for i in range(4):
        mixed = (mixed ^ low[np.minimum(start + i, end - 1)]) * np.uint32(0x9E3779B1)
        mixed = (mixed ^ low[np.maximum(end - 1 - i, start)]) * np.uint32(0x85EBCA6B)
        mixed ^= mixed >> np.uint32(15)
    return (mixed % np.uint32(WORDS - 1)).astype(np.int32)


def _logsum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(scores - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class SecretField:
    """Weights of the features and of neighbouring labels."""

    def __init__(self):
        self.weights = np.zeros((sum(buckets for *_, buckets in FEATURES), 3))
        self.moves = np.zeros((3, 3))  # from label, to label

    def fit(self, features: np.ndarray, labels: np.ndarray, steps: int = 120, rate: float = 0.15, decay: float = 1e-4) -> None:
        """Raises the likelihood of the label sequences (sequence, token) by Adam steps."""
        count, length = labels.shape
        flat, columns = features.reshape(count * length, -1), features.shape[2]
        true = np.eye(3)[labels]
        true_moves = np.einsum("sta,stb->ab", true[:, :-1], true[:, 1:])
        parameters = [self.weights, self.moves]
        first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        for step in range(1, steps + 1):
            scores = self.weights[flat].sum(axis=1).reshape(count, length, 3)
            ahead, back = scores.copy(), np.zeros_like(scores)
            for t in range(1, length):
                ahead[:, t] += _logsum(ahead[:, t - 1, :, None] + self.moves, 1)
                u = length - 1 - t
                back[:, u] = _logsum(self.moves + (scores[:, u + 1] + back[:, u + 1])[:, None, :], 2)
            total = _logsum(ahead[:, -1], 1)[:, None, None]
            error = np.exp(ahead + back - total) - true
            pairs = ahead[:, :-1, :, None] + self.moves + (scores + back)[:, 1:, None, :] - total[..., None]
            flat_error = np.repeat(error.reshape(-1, 3), columns, axis=0)
            slope = np.stack([np.bincount(flat.ravel(), flat_error[:, y], len(self.weights)) for y in range(3)], axis=1)
            slopes = [slope / count + decay * self.weights, (np.exp(pairs).sum(axis=(0, 1)) - true_moves) / count + decay * self.moves]
            for p, g, m, v in zip(parameters, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def tagged(self, tokens: Tokens) -> np.ndarray:
        """The most likely label of every token, text by text."""
        labels = np.full(len(tokens.text), OUTSIDE)
        # What BEGIN and INSIDE score over OUTSIDE, as the two halves of one number for speed.
        over = (self.weights[:, :OUTSIDE] - self.weights[:, [OUTSIDE]]).astype(np.float32).view(np.complex64).ravel()
        gain = np.zeros(len(labels), np.complex64)
        for row in tokens.features:
            gain += over[row]
        gain = gain.view(np.float32).reshape(-1, 2)
        # The most that neighbours can add to a label over OUTSIDE, a text's ends included.
        before = np.maximum((self.moves - self.moves[:, [OUTSIDE]]).max(axis=0), 0)
        after = np.maximum((self.moves - self.moves[OUTSIDE]).max(axis=1), 0)
        open_tokens = np.flatnonzero((gain >= -(before + after)[:OUTSIDE].astype(np.float32) - 1e-3).any(axis=1))
        if not len(open_tokens):
            return labels
        apart = (np.diff(open_tokens) > 1) | (np.diff(tokens.text[open_tokens]) > 0)
        firsts = np.concatenate([[0], np.flatnonzero(apart) + 1])
        lengths = np.diff(np.append(firsts, len(open_tokens)))
        order = np.argsort(-lengths, kind="stable")
        begin, lengths = open_tokens[firsts[order]], lengths[order]
        scores = np.zeros((len(labels), 3), np.float32)
        scores[open_tokens, :OUTSIDE] = gain[open_tokens]

        def outside(at: np.ndarray, of: np.ndarray) -> np.ndarray:
            """Whether a token of the same text, then certainly outside, stands at a place."""
            return (at >= 0) & (at < len(labels)) & (tokens.text[np.clip(at, 0, len(labels) - 1)] == tokens.text[of])

        best = scores[begin] + np.where(outside(begin - 1, begin)[:, None], self.moves[OUTSIDE], 0)
        came = []
        for t in range(1, lengths[0]):
            active = np.searchsorted(-lengths, -t, side="left")  # runs longer than t
            paths = best[:active, :, None] + self.moves
            came.append(paths.argmax(axis=1))
            best[:active] = paths.max(axis=1) + scores[begin[:active] + t]
        last = begin + lengths - 1
        label = (best + np.where(outside(last + 1, last)[:, None], self.moves[:, OUTSIDE], 0)).argmax(axis=1)
        for t in range(lengths[0] - 1, -1, -1):
            active = np.searchsorted(-lengths, -t, side="left")
            labels[begin[:active] + t] = label[:active]
            if t:
                label[:active] = came[t - 1][np.arange(active), label[:active]]
        return labels


def training_windows(
    texts: list[str], taught: SecretField | None = None, most_secrets: int = 150, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of token sequences around ``most_secrets`` known secrets, and of plain ones.

    Half of the plain ones lie around long words, which look most like secrets.  With a field that
    was ``taught`` already, sequences around plain tokens that it takes for secrets are added.
    """
    tokens = Tokens(texts)
    labels = np.full(len(tokens.text), OUTSIDE)
    for number, text in enumerate(texts):
        low, high = tokens.bounds[number : number + 2]
        for start, end in secret_values(text):
            inside = low + np.flatnonzero((tokens.start[low:high] < end) & (tokens.end[low:high] > start))
            labels[inside] = INSIDE
            labels[inside[:1]] = BEGIN
    secrets = np.flatnonzero(labels == BEGIN)
    if not len(secrets) or len(labels) < WINDOW:
        return np.zeros((0, WINDOW, len(FEATURES)), np.int32), np.zeros((0, WINDOW), np.int64)
    draw = np.random.default_rng(seed)
    secrets = draw.permutation(secrets)[:most_secrets]
    plain = (PLAIN * len(secrets) + 200) // 2
    long_words = np.flatnonzero((labels == OUTSIDE) & (tokens.end - tokens.start >= LONG_WORD))
    middles = [secrets, draw.integers(0, len(labels), plain), long_words[draw.integers(0, len(long_words), plain)] if len(long_words) else long_words]
    if taught:
        wrong = np.flatnonzero((taught.tagged(tokens) != OUTSIDE) & (labels == OUTSIDE))
        middles.append(draw.permutation(wrong)[:plain])
    middles = np.concatenate(middles)
    begins = np.clip(middles - draw.integers(2, WINDOW - 2, len(middles)), 0, len(labels) - WINDOW)
    at = begins[:, None] + np.arange(WINDOW)
    features = np.moveaxis(tokens.features[:, at], 0, 2).copy()
    # Half of the features are hidden at random, so that none relies on another, and all around
    # every second secret, so that the changes between its characters tell it, whatever its length.
    ends = np.cumsum([buckets for *_, buckets in FEATURES]) - 1
    bare = (np.arange(len(at)) < len(secrets)) & (np.arange(len(at)) % 2 == 0)
    for column, (name, distance, _) in enumerate(FEATURES):
        if name not in ("file", "turns"):
            features[(bare & (distance != 0)) | (draw.random(len(at)) < 0.5), :, column] = ends[column]
    return features, labels[at]


def taught_field(texts: list[str]) -> SecretField | None:
    """A field fitted on the known secrets of ``texts``, and once more with its own mistakes."""
    field = None
    for _ in range(2):
        features, labels = training_windows(texts, field)
        if not len(labels):
            return None
        field = SecretField()
        field.fit(features, labels)
    return field


def learned_field(docs: DataFrame, sample_chars: int = 10_000_000, text_col: str = "text") -> SecretField | None:
    """A field trained on about ``sample_chars`` characters of whole texts, drawn by their hash.

    Half are drawn from the texts with a known secret, however rare, and half from the others.
    None if there is no known secret to learn from.
    """
    texts = docs.select(F.col(text_col).alias("text")).where("length(text) > 0").withColumn("part", F.col("text").rlike(ANY_KNOWN))
    drawn = common.text_sample(texts, sample_chars // 2).collect()
    return taught_field(sorted({row.text for row in drawn}))


def found_secrets(texts: list[str], field: SecretField | None) -> list[list[tuple[str, int, int]]]:
    """Known secrets of each text, and those that the field tags apart from them, in order."""
    spans = [known_secrets(text) for text in texts]
    if field:
        tokens = Tokens(texts)
        labels = field.tagged(tokens)
        secret = labels != OUTSIDE
        same = np.concatenate([[False], secret[:-1] & (tokens.text[1:] == tokens.text[:-1])])[: len(labels)]
        begins = np.flatnonzero(secret & ((labels == BEGIN) | ~same))
        goes_on = np.concatenate([(labels[1:] == INSIDE) & (tokens.text[1:] == tokens.text[:-1]), [False]])[: len(labels)]
        ends = np.flatnonzero(secret & ~goes_on)
        known = [list(s) for s in spans]
        for b, e in zip(begins, ends):
            number, start, end = tokens.text[b], int(tokens.start[b]), int(tokens.end[e])
            if all(end <= s or start >= t for _, s, t in known[number]):
                spans[number].append(("learned", start, end))
        spans = [sorted(s, key=lambda x: (x[1], KINDS.index(x[0]))) for s in spans]
    return spans


def scan(docs: DataFrame, field: SecretField | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``secrets`` of every row of ``docs``: kind, start and end (exclusive) in code points.

    A null or empty text has none; repeated rows are scanned each time; other columns are not
    read.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.text_slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found = [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found_secrets(texts, field)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(span))], ["id", "secrets"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, secrets array<struct<kind string, start long, end long>>"
    return rows.mapInArrow(scanned, schema).withColumnRenamed("id", id_col)


def summary(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of known secrets of each kind, a digest of them, and all spans as ``kind:start:end``."""

    def written(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    known = F.filter("secrets", lambda s: s.kind != "learned")
    return scanned.select(
        id_col, *counts[:3], F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"), counts[3])
