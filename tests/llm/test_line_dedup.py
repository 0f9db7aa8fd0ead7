"""Repeated lines against comparison of all pairs of lines."""

from farebox.llm import line_dedup

LONG = "one two three four five six seven eight nine ten"
ROWS = [
    (5, f"{LONG}\nshort line\nanother line of text"),
    (1, f"  {LONG}  \nfresh words that stand here only once in all documents"),
    (2, LONG.replace("five", "FIVE") + "\n" + LONG.replace("five ", "") + "\n" + LONG.replace("ten", "ten eleven")),
    (3, LONG.replace("one two", "two one") + "\nshort line"),
    (4, None),
    (6, ""),
    (7, "another line of text\nanother line of text"),
    (8, LONG.replace("five", "FIVE").replace("nine", "NINE")),
]


def distance(a, b):
    """Edit distance in words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines_match_all_pairs(documents):
    lines = {(i, n): line.strip(" ").split(" ") for i, text in ROWS for n, line in enumerate((text or "").split("\n"))}
    first = {}
    for place in sorted(lines):
        if any(lines[place]):
            first.setdefault(tuple(lines[place]), place)
    expected = {}
    for place, words in lines.items():
        if not any(words):
            continue
        near = [p for w, p in first.items() if min(len(w), len(words)) >= 5 and p < first[tuple(words)] and distance(w, words) == 1]
        if near:
            expected[place] = (*min(near), True)
        elif first[tuple(words)] != place:
            expected[place] = (*first[tuple(words)], False)
    found = {(r.doc_id, r.line_no): (r.kept_id, r.kept_line, r.near) for r in line_dedup.repeated_lines(documents(ROWS)).collect()}
    assert found == expected and any(near for *_, near in expected.values())


def test_texts_lose_repeated_lines_only(documents, no_documents):
    left = line_dedup.without_repeated_lines(documents(ROWS))
    texts = {r.doc_id: r.text for r in left.collect()}
    assert left.columns == no_documents.columns
    assert texts[5] == "another line of text" and texts[4] is None and texts[6] == "" and 2 not in texts and 7 not in texts
    assert line_dedup.without_repeated_lines(no_documents).count() == 0


def test_odd_texts(odd_documents):
    assert [(r.doc_id, r.kept_id) for r in line_dedup.repeated_lines(odd_documents).collect()] == [(8, 7)]


def test_lines_of_any_length_are_compared(documents):
    texts = ["}", "https://example.org/a/long/address", "一行没有空格的文字", "a\tb\tc", "two words"]
    docs = documents([(1, "\n".join(texts)), (2, "\n \n\t\n".join(texts)), (3, "\n\t\n \n")])
    found = line_dedup.repeated_lines(docs).collect()
    assert {(r.doc_id, r.line_no, r.kept_id, r.kept_line) for r in found} == {(2, 3 * i, 1, i) for i in range(5)}


def test_lines_with_the_same_neighbours_in_another_order(documents):
    """Line 1 has the word pairs of line 2 in another order; line 3 differs from line 2 by one word."""
    docs = documents([
        (1, "the dog and the cat and the bird sat down here"),
        (2, "the cat and the dog and the bird sat down here"),
        (3, "the cat and the dog and the bird sat down there")])
    assert [(r.doc_id, r.kept_id, r.near) for r in line_dedup.repeated_lines(docs).collect()] == [(3, 2, True)]


def test_both_ways_to_reach_candidate_lines_agree(documents, monkeypatch):
    docs = documents(ROWS)
    sent = sorted(map(tuple, line_dedup.repeated_lines(docs).collect()))
    monkeypatch.setattr(line_dedup, "SENT_LINES", -1)
    assert sorted(map(tuple, line_dedup.repeated_lines(docs).collect())) == sent


def test_very_long_lines(documents):
    """Two lines of 100,000 equal words; one of them has a word more."""
    docs = documents([(1, "word " * 100_000), (2, "word " * 100_001), (3, "x" * 100_000)])
    assert [(r.doc_id, r.kept_id, r.near) for r in line_dedup.repeated_lines(docs).collect()] == [(2, 1, True)]
