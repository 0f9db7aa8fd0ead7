"""Encoding against the tokenizers library, and the round trip of ids."""

import os

from tokenizers import Tokenizer

from farebox.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs):
    library = Tokenizer.from_file(FILE)
    rows = bpe.encode_and_decode(docs, FILE).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_odd_texts_encode_as_the_library_does(odd_documents, no_documents):
    check(odd_documents)
    assert bpe.encode_and_decode(no_documents, FILE).count() == 0


def test_special_tokens_inside_words(documents):
    check(documents([(1, "a<|endoftext|>b <|startoftext|> <|endof"), (2, "It's 2024, isn't it?\x1cx\x85y")]))


def test_documents_table(spark, sf):
    check(spark.read.parquet(f"{sf}/documents.parquet").limit(200))
