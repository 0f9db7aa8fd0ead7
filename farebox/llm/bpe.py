"""Byte-pair encoding and decoding of whole texts with a word-end vocabulary.

Each distinct word is merged with a segment tree over the ranks of its adjacent pairs.  A
leaf holds ``(rank, position)`` of one pair, so the root is the leftmost pair of lowest rank.
A merge changes three leaves at most, each in logarithmic time, and merging ends when the
root holds no mergeable pair.  A word of any length, even a text without a single space,
therefore costs ``n log n`` steps.

Encoded words are remembered per Python worker up to a fixed number of entries, because the
words of a corpus repeat; this changes speed only.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import common

#: Words that one worker remembers, and the longest word it keeps, in bytes.
REMEMBERED_WORDS, REMEMBERED_BYTES = 600_000, 40


def byte_symbols() -> list[str]:
    """The printable character that stands for each of the 256 bytes in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take the
    characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordVocabulary:
    """A byte-pair vocabulary file: its merges, split pattern and special tokens.

    ``path`` is a JSON file of the tokenizers format with a BPE model that marks word ends,
    a normalizer of NFC, white-space folding and lower-casing, and a split pattern.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        ids, self.end = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.special = {text.encode(): i for text, i in special.items()}
        self.tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in [*ids.items(), *special.items()]:
            self.tokens[i] = token
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: Rank of each mergeable pair of ids, and the merged id of each rank.
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.results = [ids[a + b] for a, b in pairs]
        symbols = byte_symbols()
        self.inner = [ids[s] for s in symbols]
        self.last = [ids[s + self.end] for s in symbols]
        split = next(p for p in stored["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # The file's \s is Unicode's White_Space, which leaves out the separators U+001C to U+001F.
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"[^\s", r"[^\p{White_Space}"))
        self.specials = regex.compile(b"(" + b"|".join(map(regex.escape, self.special)) + b")") if special else None
        #: Packed ids of pieces of text between white space and of the lower-cased words within
        #: them; a word that stands alone is the same piece, so one table serves both.
        self.remembered: dict[bytes, bytes] = {}

    def merged(self, word: bytes) -> list[int]:
        """Token ids of one word of UTF-8 bytes."""
        inner = self.inner
        symbols = [inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        count = len(symbols)
        if count == 1:
            return symbols
        # A leaf holds rank * count + position, so the root is the leftmost pair of lowest rank.
        rank, none = self.ranks.get, len(self.results) * count
        leaves = []
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            found = rank(pair)
            leaves.append(none if found is None else found * count + i)
        width = 1 << (count - 2).bit_length()
        level = leaves + [none] * (width - count + 1)
        tree = level
        while len(level) > 1:
            level = list(map(min, level[::2], level[1::2]))
            tree = level + tree
        tree.insert(0, none)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while tree[1] < none:
            lowest, i = divmod(tree[1], count)
            j = after[i]
            h, k = before[i], after[j]
            symbols[i], symbols[j], after[i] = self.results[lowest], -1, k
            # The merged symbol makes new pairs with both neighbours; its right part's pair is gone.
            found = None
            if k < count:
                before[k] = i
                found = rank((symbols[i], symbols[k]))
            changes = [(i, none if found is None else found * count + i)]
            if k < count:
                changes.append((j, none))
            if h >= 0:
                found = rank((symbols[h], symbols[i]))
                changes.append((h, none if found is None else found * count + h))
            for node, value in changes:
                node += width
                while node and tree[node] != value:
                    tree[node] = value
                    other = tree[node ^ 1]
                    node >>= 1
                    if other < value:
                        value = other
        return [s for s in symbols if s >= 0]

    def packed(self, piece: bytes, encode: Callable[[bytes], bytes]) -> bytes:
        """Packed ids of a piece or word, remembered if short."""
        known = self.remembered
        if (ids := known.get(piece)) is None:
            ids = encode(piece)
            if len(piece) <= REMEMBERED_BYTES:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                known[piece] = ids
        return ids

    def word(self, word: bytes) -> bytes:
        """Ids, as packed 32-bit integers, of one lower-cased word."""
        return array("i", self.merged(word)).tobytes()

    def chunk(self, raw: bytes) -> bytes:
        """Ids, as packed 32-bit integers, of a piece of text without ASCII white space."""
        ids: list[bytes] = []
        for part in self.specials.split(raw) if self.specials and b"<" in raw else (raw,):
            if part in self.special:
                ids.append(array("i", [self.special[part]]).tobytes())
                continue
            text = unicodedata.normalize("NFC", part.decode("utf-8", "replace"))
            # Letters are lower-cased one by one, so a final capital sigma gets no final form.
            ids += [self.packed(word.encode(), self.word) for word in self.words.findall(text.replace("Σ", "σ").lower())]
        return b"".join(ids)

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of a whole UTF-8 text."""
        known, found = self.remembered, []
        for raw in text.split():
            found.append(known.get(raw) or self.packed(raw, self.chunk))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings, parted by spaces, word-end marks and special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_loaded: dict[str, WordVocabulary] = {}


def vocabulary(path: str) -> WordVocabulary:
    """The vocabulary at ``path``, read once per Python worker."""
    if path not in _loaded:
        _loaded[path] = WordVocabulary(path)
    return _loaded[path]


def encode_and_decode(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``ids array<int>`` and their decoded text.

    ``vocabulary_file`` must be readable at the same path on every machine.  A null or empty
    text has no ids and decodes to the empty text; repeated rows give repeated results; other
    columns of ``docs`` are not read.
    """

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(vocabulary_file)
        for batch in common.text_slices(batches, "text"):
            ids = [words.encode(text) for text in common.utf8_texts(batch.column("text"))]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            decoded = pa.array([words.decode(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, decoded], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded string"
    return rows.mapInArrow(encoded, schema).withColumnRenamed("id", id_col)


def token_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of ids and SHA-256 digests of the ids and of the decoded text."""
    return encoded.select(
        id_col,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
