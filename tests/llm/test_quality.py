import os

import numpy as np
import pyarrow as pa

from chirpline.llm.quality import (SIZE, FactorisationMachine, document_quality, text_features, train_classifier,
                                   with_scores)


def test_linear_time_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    machine = FactorisationMachine(0.3, rng.normal(size=SIZE), rng.normal(size=(SIZE, 4)))
    x = text_features(pa.array(["some words, some MORE words", "", None, "9 | 9 | 9\nnew line"]))
    margins = machine.sums(x)[0]
    for row, margin in enumerate(margins):
        at = slice(x.bounds[row], x.bounds[row + 1])
        index, value = x.index[at], x.value[at]
        plain = machine.bias + machine.weights[index] @ value
        for i in range(len(index)):
            for j in range(i):
                plain += machine.factors[index[i]] @ machine.factors[index[j]] * value[i] * value[j]
        assert abs(plain - margin) < 1e-4


def test_features_do_not_depend_on_the_batch():
    texts = ["one two two", None, "Ünï\n\ncode 99", "", "x " * 5000]
    x = text_features(pa.array(texts))
    for i, text in enumerate(texts):
        own = text_features(pa.array([text], pa.string()))
        at = slice(x.bounds[i], x.bounds[i + 1])
        assert (own.index == x.index[at]).all() and np.allclose(own.value, x.value[at])


def test_held_out_accuracy(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    rows = document_quality(spark, sf).where("held_out").join(labels, "doc_id").collect()
    right = sum(r["predicted"] == r["quality"] for r in rows)
    good = [r for r in rows if r["quality"] == 1]
    assert len(rows) > 500 and right / len(rows) > 0.97
    assert sum(r["predicted"] for r in good) / len(good) > 0.98


def test_odd_rows_and_labels(spark, documents):
    docs = documents([None, "", "a b c", "a b c", "long " * 200_000, "!!! ###"]).withColumnRenamed("lang", "score")
    labels = spark.createDataFrame([(2, 1), (2, 1), (5, 0), (None, 1), (3, None), (99, 0), (4, 7)],
                                   "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in with_scores(docs, train_classifier(docs, labels, "quality")).collect()}
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] and scores[2] == scores[3] > scores[5]
    untrained = train_classifier(docs, labels.limit(0), "quality")
    assert {r["score"] for r in with_scores(docs, untrained).collect()} == {0.5}
    assert with_scores(documents([]), untrained).collect() == []
