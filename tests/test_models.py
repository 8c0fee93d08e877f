"""Model features, training, save/load and scoring on a separable set."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from chirpline.operators.features import hashed_term_counts
from chirpline.plans import training

POSITIVE = ["great", "happy", "love"]
NEGATIVE = ["awful", "sad", "hate"]


def _token(rnd):
    """An all-letter token without adjacent repeats (made up for the test)."""
    out = []
    while len(out) < 8:
        ch = rnd.choice("bcdfgjkmpqvwxz")
        if not out or out[-1] != ch:
            out.append(ch)
    return "".join(out)


@pytest.fixture(scope="module")
def separable(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(200):
        words = POSITIVE if i % 2 == 0 else NEGATIVE
        rows.append((str(i), 1 - i % 2, " ".join(words + [_token(rnd)])))
    return spark.createDataFrame(rows, "item_id string, label int, text string")


def test_happy_bucket(spark):
    df = spark.createDataFrame([("1", "happy")], "item_id string, text string")
    got = hashed_term_counts(df, "text", 5000, keep=("item_id",)).collect()
    assert [(r["bucket"], r["count"]) for r in got] == [(347, 1.0)]


def test_hashed_counts_repeat_and_empty(spark):
    df = spark.createDataFrame([("1", "happy happy day"), ("2", "")], "item_id string, text string")
    got = sorted((r["item_id"], r["count"]) for r in
                 hashed_term_counts(df, "text", 5000, keep=("item_id",)).collect())
    assert got == [("1", 1.0), ("1", 2.0), ("2", 1.0)]


def test_train_save_load_predict(spark, separable):
    train = separable.where(F.col("item_id").cast("int") % 10 < 7)
    test = separable.where(F.col("item_id").cast("int") % 10 >= 7)
    model = training.train_model(train)
    path = tempfile.mkdtemp(prefix="model-") + "/model"
    training.save_model(model, path)
    training.save_model(model, path)  # overwrite is allowed
    loaded = training.load_model(path)
    before = training.predict(model, test).orderBy("item_id").collect()
    after = training.predict(loaded, test).orderBy("item_id").collect()
    assert [r["prediction"] for r in before] == [r["prediction"] for r in after]
    assert all((r["margin"] > 0) == (r["prediction"] == 1.0) for r in after)
    accuracy = sum(1 for r in after if r["prediction"] == r["label"]) / len(after)
    assert accuracy >= 0.95


def test_null_text_scores_as_empty(spark, separable):
    model = training.train_model(separable)
    df = spark.createDataFrame([("x", None), ("y", "")], "item_id string, text string")
    got = training.predict(model, df).collect()
    assert got[0]["prediction"] == got[1]["prediction"]
    assert got[0]["text"] is None
