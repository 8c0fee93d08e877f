import os

import numpy as np
import pyarrow as pa
import pytest

from chirpline.llm.languages import (build_filters, document_languages, identify_languages, language_shares,
                                     text_grams, train_filters)


def plain_grams(text):
    """The 4-byte windows of a text, without those that start with two spaces."""
    data = bytes(c if 97 <= c < 123 or c >= 128 else 32 for c in f" {(text or '').lower()}  ".encode())
    return [int.from_bytes(data[i:i + 4], "little") for i in range(len(data) - 3) if data[i:i + 2] != b"  "]


def test_every_window_of_every_text(monkeypatch):
    texts = ["One  TWO, drei", None, "", "a", "Ünï 99 -- x", "long text " * 50, "..."]
    for size in (1 << 20, 7):
        monkeypatch.setattr("chirpline.llm.languages.WINDOWS_AT_ONCE", size)
        found = [[] for _ in texts]
        for owner, gram in text_grams(pa.array(texts)):
            for o, g in zip(owner.tolist(), gram.tolist()):
                found[o].append(g)
        assert found == [plain_grams(t) for t in texts]


@pytest.mark.parametrize("languages", [3, 70])
def test_filters_return_all_languages_of_a_gram(languages):
    rng = np.random.default_rng(languages)
    own = {f"l{i:02}": np.unique(rng.integers(0, 3000, 900)) for i in range(languages)}
    filters = build_filters(own)
    texts = ["".join(chr(c) for c in rng.integers(97, 123, 60)) for _ in range(20)]
    learnt = {f"l{i:02}": np.array(plain_grams(t)) for i, t in zip(range(languages), texts * 9)}
    shares = language_shares(pa.array(texts), build_filters(learnt))
    for row, text in enumerate(texts):
        for i, (name, grams) in enumerate(sorted(learnt.items())):
            share = np.isin(plain_grams(text), grams).mean()
            assert abs(shares[row, i] - share) < 0.02
    assert (filters.by_chance < 0.01).all() and filters.languages == sorted(own)


def test_held_out_accuracy(spark, data_root):
    for size, least in (("sf0.01", 0.95), ("sf0.1", 0.98)):
        sf = os.path.join(data_root, size)
        langs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
        rows = document_languages(spark, sf).where("held_out and lang_pred <> 'und'").join(langs, "doc_id").collect()
        assert len(rows) > 150 and sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > least


def test_odd_rows(spark, documents):
    texts = ["the cat and the dog", "der Hund und die Katze", None, "", "12 + 34!", "THE DOG", "und die " * 100_000,
             "漢字", "the cat and the dog"]
    docs = documents(texts)
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"),
                                   ("le chien", None)], "text string, lang string")
    rows = identify_languages(docs.withColumnRenamed("lang", "score"), train_filters(known)).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
    found = {r["doc_id"]: r["lang_pred"] for r in rows}
    assert [found[i] for i in range(len(texts))] == ["en", "de", "und", "und", "und", "en", "de", "de", "en"]
    untaught = identify_languages(docs, train_filters(known.limit(0)))
    assert {(r["lang_pred"], r["score"]) for r in untaught.collect()} == {("und", 0.0)}
    assert identify_languages(documents([]), train_filters(known)).collect() == []
