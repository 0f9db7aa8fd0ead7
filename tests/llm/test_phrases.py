"""Collocations and their automata against plain counting."""

import re
from collections import Counter, defaultdict

import numpy as np

from farebox.llm import phrases
from farebox.llm.count_automaton import CountAutomaton, united


def plain_counts(texts):
    """Occurrences of every phrase of one to three words, with the language in front."""
    counts = Counter()
    for lang, text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[(lang or "und",)] += len(words)
            counts.update((lang or "und", *words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(texts, top, least):
    counts = plain_counts(texts)
    found = defaultdict(list)
    wide = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for (lang, *words), a in wide.items():
        longer = [b for (l2, *w2), b in wide.items() if l2 == lang and len(w2) > len(words)
                  and any(w2[i : i + len(words)] == words for i in range(len(w2)))]
        if any(100 * b >= 50 * a for b in longer):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])], k) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for l, r, k in cuts)
        found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, i, phrase.decode(), -a, l, r, counts[(lang,)], -score)
            for lang, rows in found.items() for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)}


def made_up_texts():
    draw = np.random.default_rng(5)
    words = ["the", "The", "old", "taxi", "mile", "é", "\x01x", "a\xa0b", "of", "zone"]
    texts = []
    for i in range(400):
        said = [words[min(9, int(n))] for n in draw.exponential(3, 40)]
        texts.append((("en", "fr", None, "und")[i % 4], " ".join(w + ("", "", "", ",", "\n", "\t")[int(draw.integers(6))] for w in said)))
    return texts + [("en", None), ("fr", ""), ("fr", " .;\n"), (None, "one")]


def automata(texts, size):
    import pyarrow as pa

    for start in range(0, len(texts), size):
        part = texts[start : start + size]
        yield from phrases.counted([pa.record_batch({"lang": [lang or "und" for lang, _ in part], "text": [text for _, text in part]})], 3)


def test_automata_count_cut_and_add_up():
    texts = made_up_texts()
    expected = {tuple(w.encode() for w in p): n for p, n in plain_counts(texts).items() if n}
    whole = united(list(automata(texts, 100)))
    assert dict(whole.phrases()) == expected
    assert dict(CountAutomaton.from_bytes(whole.to_bytes()).phrases()) == expected
    ordered = sorted(expected)
    for bounds in (ordered[5::40], [ordered[7], (b"en", b"nowhere"), (b"fr", b"the", b"zz"), (b"zz",)]):
        bounds = sorted(bounds)
        parts = dict(whole.cut(bounds))
        for i, (low, high) in enumerate(zip([(), *bounds], [*bounds, (b"\xff",)])):
            inside = {p: n for p, n in expected.items() if low <= p < high}
            assert dict(parts[i].phrases() if i in parts else {}) == inside
    often = whole.frequent(10)
    assert dict(often.phrases()) == {p: n for p, n in expected.items() if n >= 10}
    asked = [*expected, (b"en", b"the", b"nowhere"), (b"xx",), (b"en", b"the", b"the", b"the", b"the")]
    assert whole.composed(asked).tolist() == [*expected.values(), 0, 0, 0]


def test_collocations_match_plain_counting(documents, monkeypatch):
    texts = made_up_texts()
    parts = [documents([(i, text)], lang=lang) for i, (lang, text) in enumerate(texts[-4:])]
    by_lang = defaultdict(list)
    for i, (lang, text) in enumerate(texts[:-4]):
        by_lang[lang].append((i, text))
    docs = None
    for part in [*(documents(rows, lang=lang) for lang, rows in by_lang.items()), *parts]:
        docs = part if docs is None else docs.union(part)
    expected = plain_collocations(texts, 30, 10)
    assert len(expected) > 60
    assert set(map(tuple, phrases.collocations(docs, top=30).collect())) == expected
    monkeypatch.setattr(phrases, "RANGE_CHARS", 4000)
    monkeypatch.setattr(phrases, "BOUND_CHARS", 1500)
    assert len(phrases.range_bounds(docs.select("lang", "text"), 3)) > 5
    assert set(map(tuple, phrases.collocations(docs, top=30).collect())) == expected


def test_odd_and_empty_tables(odd_documents, no_documents):
    found = phrases.collocations(odd_documents).collect()
    assert [(r.phrase, r.a, r.l, r.r) for r in found] == [("word word word", 29998, 30000, 29999)]
    assert phrases.collocations(no_documents).count() == 0
