"""Model search routine on a small separable set."""

import random

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from chirpline.plans import tuning


def test_best_index_prefers_earliest_tie():
    assert tuning.best_index([0.5, 0.9, 0.9, 0.1]) == 1
    assert tuning.best_index([0.7]) == 0


def test_grid_is_cartesian_in_key_order(spark):
    _, maps, points = tuning.search_pipeline(tuning.FAMILIES["svm"])
    assert len(maps) == len(points) == 12
    assert points[0] == {"num_features": 1000, "reg_param": 0.1, "max_iter": 5}
    assert points[1] == {"num_features": 1000, "reg_param": 0.1, "max_iter": 10}
    assert {"num_features": 5000, "reg_param": 0.01, "max_iter": 5} in points


@pytest.fixture(scope="module")
def split(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(240):
        words = ["great", "happy", "love"] if i % 2 == 0 else ["awful", "sad", "hate"]
        # A made-up filler token per row, so texts differ.
        filler = "".join(rnd.choice("bcdfgkmpqvwxz") for _ in range(7))
        rows.append((str(i), " ".join(words + [filler]), float(1 - i % 2)))
    df = spark.createDataFrame(rows, "item_id string, text string, label double")
    df = tuning.with_folds(df, "item_id").persist()
    is_test = F.col("item_id").cast("int") % 10 >= 7
    return df.where(~is_test), df.where(is_test)


def test_search_reports_one_best_point(spark, split):
    train, test = split
    report = tuning.search(spark, tuning.FAMILIES["bayes"], train, test).collect()
    assert len(report) == 2
    best = [r for r in report if r["is_best"]]
    assert len(best) == 1 and best[0]["test_accuracy"] >= 0.95
    assert all(r["test_accuracy"] is None for r in report if not r["is_best"])


def test_folds_are_read_without_copies(split, monkeypatch):
    train, _ = split
    family, cached, fit = tuning.FAMILIES["bayes"], [], Pipeline.fit

    def noted(self, rows, params=None):
        cached.append(rows.storageLevel.useMemory)
        return fit(self, rows, params)

    monkeypatch.setattr(Pipeline, "fit", noted)
    pipeline, param_maps, _ = tuning.search_pipeline(family)
    model = tuning.cross_validate(tuning.with_features(train, family), pipeline, param_maps)
    assert len(model.avgMetrics) == 2 and min(model.avgMetrics) > 0.95
    assert cached and not any(cached)


def test_folds_cover_every_row(split):
    train, _ = split
    folds = {r[0] for r in train.select("fold").distinct().collect()}
    assert folds == {0, 1, 2}


@pytest.mark.parametrize("job", [tuning.tune_logistic, tuning.tune_boosting, tuning.tune_svm, tuning.tune_forest,
                                 tuning.tune_bayes])
def test_searches_beat_the_majority(spark, sf001, job):
    report = job(spark, sf001).collect()
    best = [r for r in report if r["is_best"]]
    assert len(best) == 1 and best[0]["mean_auc"] == max(r["mean_auc"] for r in report)
    assert best[0]["test_accuracy"] > majority_share(spark, sf001)


def majority_share(spark, folder):
    rows, _, test = tuning.labeled_split(spark, folder)
    share = test.agg(F.avg("label")).first()[0]
    rows.unpersist()
    return max(share, 1 - share)


def test_families_are_ranked_by_accuracy(spark, sf0001, monkeypatch):
    monkeypatch.setattr(tuning, "FAMILIES", {k: tuning.FAMILIES[k] for k in ("bayes", "forest")})
    rows = tuning.compare_model_families(spark, sf0001).orderBy("rank").collect()
    assert {r["family"] for r in rows} == {"bayes", "forest"} and rows[0]["rank"] == 1
    assert rows[0]["test_accuracy"] >= rows[1]["test_accuracy"]


def test_grid_search_and_its_winner(spark, sf0001, monkeypatch):
    grid = tuning.cross_validate_grid(spark, sf0001).collect()
    assert len(grid) == 4 and sum(r["is_best"] for r in grid) == 1
    small = tuning.Family("logistic", (("num_features", (1000,)), ("reg_param", (0.1, 0.01))))
    monkeypatch.setitem(tuning.FAMILIES, "logistic", small)
    winner = tuning.best_grid_point_of_search(spark, sf0001).collect()
    assert len(winner) == 1 and winner[0]["grid_index"] in (0, 1) and winner[0]["mean_metric"] > 0.5


def test_partitions_follow_the_rows_and_the_learner(spark):
    rows = spark.range(0, 60_000, numPartitions=2)
    spread = tuning.in_even_partitions(rows, tuning.FAMILIES["boosting"])
    assert spread.rdd.getNumPartitions() == 3 and spread.distinct().count() == 60_000
    assert tuning.in_even_partitions(rows, tuning.FAMILIES["svm"]).rdd.getNumPartitions() == 1
    few = rows.where("id < 100")
    assert tuning.in_even_partitions(few, tuning.FAMILIES["forest"]).rdd.getNumPartitions() == 2
