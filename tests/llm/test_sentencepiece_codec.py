import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from chirpline.llm.sentencepiece_codec import Transducer, decode_documents, encode_documents, encoded_documents
from chirpline.llm.token_counts import model_file

MODEL = model_file("piece_bpe_32k.model")
PARTS = [" ", " ", "  ", "   ", "the", "ing", "Un", "tion", "\n", "\t", "é", "ß", "漢", "字", "😀", "▁", "<s>", "<0x41>", "1",
         "2024", ".", "...", "a", "b", "e", "r", "s", "t", "!", "==", " ", "　", "\0"]


@pytest.fixture(scope="module")
def machine():
    with open(MODEL, "rb") as file:
        return Transducer(file.read())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def ids_of(machine, text):
    return np.frombuffer(machine.encode(text), np.int32).tolist()


def test_paths_are_the_library_encodings(machine, library):
    rng = random.Random(1)
    for _ in range(15_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 12)))
        assert ids_of(machine, text) == library.encode(text), repr(text)
    for n in range(70):
        for text in (" " * n, " " * n + "word", "a" + " " * n, "=" * n, "-" * n, "a" * n):
            assert ids_of(machine, text) == library.encode(text), repr(text)


def test_decoding(machine, library):
    rng = random.Random(2)
    lists = lambda rows: pa.array(rows, pa.list_(pa.int32()))
    texts = ["".join(rng.choices([p for p in PARTS if "▁" not in p], k=rng.randint(0, 12))) for _ in range(3000)]
    assert machine.decode(lists([ids_of(machine, text) for text in texts])).to_pylist() == texts
    ids = [[rng.randrange(259, 32_000) for _ in range(rng.randint(0, 8))] for _ in range(3000)]
    assert machine.decode(lists(ids)).to_pylist() == [library.decode(i) for i in ids]
    # Half a character, beside whole ones.
    some = [None, [], ids_of(machine, "漢字 a"), [machine.bytes[0xE6]], None]
    assert machine.decode(lists(some)).to_pylist() == ["", "", "漢字 a", "\ufffd", ""]
    assert machine.decode(lists(some).slice(1, 2)).to_pylist() == ["", "漢字 a"]


def test_documents_round_trip(spark, data_root, library):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    encoded = encode_documents(docs, MODEL).cache()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = encoded.collect()
    assert len(rows) == len(texts)
    assert all(r["token_ids"] == library.encode(texts[r["doc_id"]]) for r in rows)
    assert {r["doc_id"]: r["text"] for r in decode_documents(encoded, MODEL).collect()} == texts


def test_odd_rows(documents):
    texts = [None, "", " ", "word", "word", "x" * 30_000, "long text " * 50_000]
    rows = encode_documents(documents(texts).withColumnRenamed("lang", "token_ids"), MODEL).collect()
    assert len(rows) == len(texts) and all(r["n_tokens"] == len(r["token_ids"]) for r in rows)
    assert [r["n_tokens"] for r in sorted(rows, key=lambda r: r["doc_id"])][:2] == [0, 0]
    assert encode_documents(documents([]), MODEL).collect() == []


def test_encoded_documents_decode_to_their_texts(spark, sf0001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = {r["doc_id"]: r["decoded_sha256"] for r in encoded_documents(spark, sf0001).collect()}
    assert found == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in texts.items()}
