"""Quality metrics against hand counts and a brute-force ROC."""

import random

import pytest
from pyspark.sql import functions as F

from chirpline.operators import metrics


@pytest.fixture(scope="module")
def pairs(spark):
    # 16 judged pairs: TP 7, TN 5, FP 2, FN 2.
    rows = [(1.0, 1.0)] * 7 + [(0.0, 0.0)] * 5 + [(1.0, 0.0)] * 2 + [(0.0, 1.0)] * 2
    return spark.createDataFrame(rows, "prediction double, label double")


def test_accuracy(pairs):
    r = metrics.accuracy(pairs).first()
    assert (r["n"], r["accuracy"]) == (16, pytest.approx(12 / 16))


def test_precision_recall_by_threshold(pairs):
    p = {r[0]: r[1] for r in metrics.precision_by_threshold(pairs).collect()}
    rc = {r[0]: r[1] for r in metrics.recall_by_threshold(pairs).collect()}
    assert p == {1.0: pytest.approx(7 / 9), 0.0: pytest.approx(9 / 16)}
    assert rc == {1.0: pytest.approx(7 / 9), 0.0: pytest.approx(1.0)}


def test_area_under_roc(pairs):
    assert metrics.area_under_roc(pairs).first()["auc"] == pytest.approx(47 / 63)
    assert metrics.summary(pairs).first()["auc"] == pytest.approx(47 / 63)


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0)], "prediction double, label double")
    assert metrics.area_under_roc(df).first()["auc"] is None


def brute_force_curve(rows):
    pos = sum(1 for _, y in rows if y == 1)
    neg = len(rows) - pos
    out = {}
    points = [(0.0, 0.0)]
    for t in sorted({s for s, _ in rows}, reverse=True):
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y != 1)
        out[t] = (tp / (tp + fp), tp / pos if pos else 0.0)
        points.append((fp / neg, tp / pos))
    points.append((1.0, 1.0))
    auc = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(points, points[1:]))
    return out, auc


def test_margin_curve_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(round(rnd.gauss(0, 1), 2), float(rnd.random() < 0.4)) for _ in range(600)]
    df = spark.createDataFrame(rows, "margin double, label double").repartition(5)
    expected, auc = brute_force_curve(rows)
    got = metrics.threshold_curve(df, "margin", "label").collect()
    assert len(got) == len(expected)
    for r in got:
        p, rc = expected[r["threshold"]]
        assert r["precision"] == pytest.approx(p)
        assert r["recall"] == pytest.approx(rc)
        assert r["auc"] == pytest.approx(auc)


def test_area_and_accuracy_equal_mllib(spark):
    from pyspark.ml.evaluation import (BinaryClassificationEvaluator,
                                       MulticlassClassificationEvaluator)
    from pyspark.ml.functions import array_to_vector

    rnd = random.Random(11)
    rows = []
    for _ in range(400):
        y = float(rnd.random() < 0.45)
        # "+ 0.0" turns -0.0 into 0.0: MLlib keys its curve by exact doubles,
        # while SQL grouping treats both zeros as one score.
        margin = round(rnd.gauss(0.6 if y else -0.2, 1.0), 1) + 0.0
        rows.append((margin, y, float(margin > 0)))
    df = spark.createDataFrame(rows, "margin double, label double, prediction double")
    raw = df.withColumn("rawPrediction", array_to_vector(F.array(-F.col("margin"), F.col("margin"))))
    mllib_auc = BinaryClassificationEvaluator(numBins=0).evaluate(raw)
    assert metrics.area_under_roc(df, "margin").first()["auc"] == pytest.approx(mllib_auc)
    mllib_acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df)
    assert metrics.accuracy(df).first()["accuracy"] == pytest.approx(mllib_acc)


def test_area_by_ranges_equals_pair_counting(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(40) / 8, float(rnd.random() < 0.4)) for _ in range(400)]
    pos, neg = [s for s, y in rows if y], [s for s, y in rows if not y]
    expected = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg))
    pairs = spark.createDataFrame(rows, "score double, label double").repartition(3)
    for ranges in (1, 5):
        assert abs(metrics.area_by_ranges(pairs, ranges, "score") - expected) < 1e-12
    assert metrics.area_by_ranges(pairs.where("label = 1"), 2, "score") == 1.0
    assert metrics.area_by_ranges(pairs.where("label = 0"), 2, "score") == 0.0
