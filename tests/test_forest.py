"""The sparse random forest against plain counting, and what it reads and stores."""

import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from chirpline.operators import forest, metrics
from chirpline.plans import tuning
from chirpline.session import ship_package


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up counts: features 3 and 8 tell the classes apart, the others are noise."""
    rnd = random.Random(7)
    found = []
    for i in range(600):
        label = i % 2
        counts = {rnd.randrange(10, 100): 1.0 for _ in range(4)}
        counts[3 if label else 8] = float(rnd.randint(1, 3))
        found.append((str(i), float(label), Vectors.sparse(100, counts)))
    found.append(("empty", 1.0, Vectors.sparse(100, {})))
    return spark.createDataFrame(found, ["item_id", "label", "features"]).persist()


def test_forest_separates_and_ignores_partitions(rows):
    learner = forest.SparseForest(keyCol="item_id", seed=1)
    one, many = learner.fit(rows.coalesce(1)), learner.fit(rows.repartition(7))
    for name in ("feature", "threshold", "share"):
        assert np.array_equal(getattr(one.trees, name), getattr(many.trees, name))
    scored = one.transform(rows)
    assert metrics.accuracy(scored).first()["accuracy"] > 0.95
    assert scored.count() == 601 and scored.where(F.col("prediction").isNull()).count() == 0


def test_best_split_equals_plain_counting(spark):
    # Feature 5 has counts 0, 1 and 4; feature 6 tells nothing.
    cells = [(0, 0, 5, 0, 6, 1), (0, 0, 5, 1, 2, 2), (0, 0, 5, 4, 0, 5), (0, 0, 6, 0, 4, 4), (0, 0, 6, 1, 4, 4)]
    found = forest.best_splits(spark.createDataFrame(cells, forest._CELLS)).collect()
    assert len(found) == 1 and found[0]["share"] == 0.5
    split = found[0]["split"]
    sides = {0.5: ((6, 1), (2, 7)), 2.5: ((8, 3), (0, 5))}
    gains = {t: sum((n * n + p * p) / (n + p) for n, p in s) - 8 for t, s in sides.items()}
    best = max(gains, key=gains.get)
    assert -split["feature"] == 5 and -split["threshold"] == best
    assert split["gain"] == pytest.approx(gains[best])


def test_rows_walk_down_the_trees():
    trees = forest.Trees.unsplit(1)
    trees.feature[0, [0, 2]], trees.threshold[0, [0, 2]] = [4, 9], [0.5, 1.5]
    row, feature, count = np.array([1, 2, 2]), np.array([4, 4, 9]), np.array([1.0, 1.0, 2.0])
    assert trees.nodes_of(3, row, feature, count).tolist() == [[1, 5, 6]]


def test_search_learns_the_same_forest_however_rows_are_spread(rows):
    """Rows of the search may move between tasks as they grow; its forests must not change with that."""
    pipeline, param_maps, _ = tuning.search_pipeline(tuning.FAMILIES["forest"])
    named = rows.withColumnRenamed("features", "features_1000")
    scores = [{r["item_id"]: r["rawPrediction"][1]
               for r in pipeline.fit(named.repartition(n), param_maps[1]).transform(named).collect()} for n in (1, 5)]
    assert scores[0] == scores[1]


def test_package_is_shipped_once_by_many_threads(spark, monkeypatch):
    shipped = []
    monkeypatch.setattr(spark.sparkContext, "_chirpline_shipped", False, raising=False)
    monkeypatch.setattr(spark.sparkContext, "addPyFile", shipped.append)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(ship_package, [spark] * 4))
    assert len(shipped) == 1
