"""Sparse boosted trees against MLlib's, and what a longer fit shares with a shorter one."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from chirpline.operators.boosting import SparseBoosting
from chirpline.operators.forest import SparseForest
from chirpline.plans import tuning


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up counts of 30 features; the label follows some of them, with noise."""
    rnd = random.Random(3)
    found = []
    for i in range(800):
        counts = {rnd.randrange(30): float(rnd.randint(1, 2)) for _ in range(6)}
        score = counts.get(1, 0) + counts.get(2, 0) - counts.get(3, 0) - counts.get(4, 0) + rnd.gauss(0, 0.7)
        found.append((str(i), float(score > 0), i % 3, Vectors.sparse(30, counts)))
    found.append(("empty", 0.0, 0, Vectors.sparse(30, {})))
    return spark.createDataFrame(found, ["item_id", "label", "fold", "features"]).persist()


def scores(model, rows):
    return {r["item_id"]: (r["rawPrediction"][1], r["prediction"]) for r in model.transform(rows).collect()}


@pytest.mark.parametrize("iterations", [1, 3])
def test_boosting_scores_as_mllib_does(rows, iterations):
    ours = scores(SparseBoosting(maxIter=iterations).fit(rows), rows)
    theirs = scores(GBTClassifier(maxIter=iterations, seed=1).fit(rows), rows)
    assert len(ours) == 801
    near = [abs(ours[k][0] - theirs[k][0]) < 1e-4 and ours[k][1] == theirs[k][1] for k in theirs]
    assert np.mean(near) > 0.97  # equally good splits may be chosen differently


def test_boosting_ignores_partitions(rows):
    one, many = (SparseBoosting(maxIter=2).fit(rows.repartition(n)).trees for n in (1, 7))
    for name in ("feature", "threshold", "share"):
        assert np.array_equal(getattr(one, name), getattr(many, name))


@pytest.mark.parametrize("learner, name", [(SparseBoosting(), "maxIter"),
                                           (SparseForest(keyCol="item_id", seed=5), "numTrees")])
def test_first_trees_equal_a_shorter_fit(rows, learner, name):
    few, more = (learner.fit(rows, {learner.getParam(name): n}) for n in (1, 2))
    assert scores(more.first(1), rows) == scores(few, rows)


def test_search_grows_trees_once_for_all_their_numbers(spark, rows, monkeypatch):
    fits, fit = [], SparseBoosting._fit

    def noted(self, dataset):
        fits.append(self.getMaxIter())
        return fit(self, dataset)

    monkeypatch.setattr(SparseBoosting, "_fit", noted)
    family = tuning.Family("boosting", (("num_features", (100,)), ("max_iter", (1, 2))))
    pipeline, param_maps, _ = tuning.search_pipeline(family)
    named = rows.withColumnRenamed("features", "features_100")
    means = tuning.cross_validate(named, pipeline, param_maps).avgMetrics
    assert fits[:3] == [2, 2, 2] and len(fits) == 4
    assert means[0] == pytest.approx(tuning.cross_validate(named, pipeline, param_maps[:1]).avgMetrics[0])
