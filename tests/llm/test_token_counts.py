import random

import pytest
import sentencepiece

from chirpline.llm.token_counts import count_tokens, model_file, safe_pieces

MODEL = model_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def odd_text(rng, size):
    return "".join(rng.choice([" ", "  ", "a", "the", "ing", "\n", "é", "▁", "▁▁", "<s>", "9", "漢", "\t", "."])
                   for _ in range(size))


def test_parts_count_like_the_whole_text(encoder):
    rng = random.Random(5)
    for _ in range(400):
        text = odd_text(rng, rng.randint(0, 80))
        parts = list(safe_pieces(text, rng.randint(1, 20)))
        assert sum(map(len, encoder.encode(parts))) == len(encoder.encode(text)), repr(text)


def test_counts_match_the_library(documents, encoder):
    rng = random.Random(6)
    texts = [None, "", " ", "word", "word", "x" * 70_000, "long text " * 20_000, "</s><s>"] + [
        odd_text(rng, 50) for _ in range(50)]
    rows = count_tokens(documents(texts).withColumnRenamed("lang", "n_tokens"), MODEL, limit=10).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens"] == len(encoder.encode(text))
        assert row["n_bytes"] == len(text.encode())
        assert row["over_limit"] == (row["n_tokens"] > 10)


def test_empty_table(documents):
    assert count_tokens(documents([]), MODEL).collect() == []
