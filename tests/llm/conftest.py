"""Small made-up tables for the training-data operators."""

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with a column that operators must leave alone."""

    def build(rows, lang="en", source="a"):
        full = [(i, text, lang, source, len(text or ""), "extra") for i, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, ids string")

    return build


#: Texts that every operator must take: null, empty, white space, signs, other scripts, very long.
ODD_TEXTS = [None, "", "  \n\t ", "#$%", "Ωmega ΑΣ é́ \U0001f600", "word " * 30_000, "x" * 50_000, "same text", "same text"]


@pytest.fixture
def odd_documents(documents):
    return documents(enumerate(ODD_TEXTS))


@pytest.fixture
def no_documents(documents):
    return documents([])
