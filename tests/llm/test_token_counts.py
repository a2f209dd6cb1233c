"""Token counts against the sentencepiece library, on made-up texts."""

import random

import sentencepiece

from linescope.llm import queries, token_counts


def test_counts_equal_the_library(spark, monkeypatch):
    model = queries.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    parts = [" ", "  ", "▁", "a", "the", "ing ", "\n", "é", "漢", "😀", "\x00", "<s>", "</s>", "<unk>", "<0x41>", "Ünicode ", "1", "zzzz"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(600)]
    texts += ["", " ", None, "the " * 20000, "x" * 40000, "漢字 " * 3000, "the"]
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)] + [(None, "the end", "a", 1), (3, texts[3], "a", 1), (3, "another text", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n_tokens int").repartition(3)
    expected = sorted((-1 if i is None else i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, *_ in rows)
    for block, shares in ((token_counts.TALLY_BYTES, token_counts.SHARES), (1000, 3)):
        monkeypatch.setattr(token_counts, "TALLY_BYTES", block)
        monkeypatch.setattr(token_counts, "SHARES", shares)
        got = token_counts.count_tokens(docs, model).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in got) == expected
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0


def test_a_word_of_a_block_has_one_entry(spark):
    docs = spark.createDataFrame([(i, "one two two", "") for i in range(50)], "doc_id long, text string, word string").coalesce(1)
    rows = {r.words: (r.spreads, r.docs, r.counts) for r in token_counts.word_tallies(docs).collect()}
    every = list(range(50))
    assert rows == {"one": ([50], every, [1] * 50), "two": ([50], every, [2] * 50), None: ([50], every, [3] * 50)}
