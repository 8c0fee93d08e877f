"""A random forest for two classes over long, sparse rows of counts.

MLlib's trees store a number per row and feature, so at thousands of features the rows outgrow
memory long before their few words do.  This learner reads only the stored counts.  Its settings
are those of MLlib's ``RandomForestClassifier``: Gini impurity, five levels, 32 bins, a draw with
replacement of the rows for each tree and of about sqrt(features) features for each node.

All trees grow together, a level per pass over the rows.  Tasks count the classes by tree, node,
feature and count; Spark adds these up and picks each node's best split.  Only the trees
themselves are on the driver.  Counts are whole numbers and rows are drawn by their key, so
a fit doesn't depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from chirpline.session import ship_package

DEPTH = 5
# Counts of a word from BINS - 1 on are told apart no further.
BINS = 32
# How often a tree draws a row, by 16 bits of the row's hash: Poisson with mean 1.
_DRAWS = np.searchsorted(np.cumsum([65536 * math.exp(-1) / math.factorial(n) for n in range(9)]),
                         np.arange(65536), side="right").astype(np.uint8)
_CELLS = "tree int, node int, feature int, bin int, negative long, positive long"


@dataclass(frozen=True)
class Trees:
    """Arrays by tree and node; the children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    Rows with more than ``threshold`` of ``feature`` go to the second child. Leaves have feature -1.
    ``share`` is the share of positive rows.
    """

    feature: np.ndarray
    threshold: np.ndarray
    share: np.ndarray

    @classmethod
    def unsplit(cls, trees: int) -> Trees:
        shape = trees, 2 ** (DEPTH + 1) - 1
        return cls(np.full(shape, -1), np.zeros(shape), np.zeros(shape))

    def first(self, trees: int) -> Trees:
        return Trees(self.feature[:trees], self.threshold[:trees], self.share[:trees])

    def followed_by(self, others: Trees) -> Trees:
        return Trees(*(np.concatenate(pair) for pair in zip(
            (self.feature, self.threshold, self.share), (others.feature, others.threshold, others.share))))

    def split(self, found: list[Row], least_gain: float) -> int:
        """Enter the rows of :func:`best_splits`; the number of nodes that were split."""
        splits = 0
        for tree, node, share, split in found:
            self.share[tree, node] = share
            if split and split["gain"] > least_gain:
                self.feature[tree, node], self.threshold[tree, node] = -split["feature"], -split["threshold"]
                self.share[tree, 2 * node + 1:2 * node + 3] = split["first"], split["second"]
                splits += 1
        return splits

    def nodes_of(self, rows: int, row: np.ndarray, feature: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The node that each of ``rows`` rows ends at in each tree, from the rows' stored counts."""
        used = np.unique(self.feature)
        place = np.searchsorted(used, feature).clip(max=len(used) - 1)
        known = used[place] == feature
        counts = np.zeros((rows, len(used)), dtype=np.uint8)
        counts[row[known], place[known]] = np.minimum(count[known], BINS - 1)
        column = np.searchsorted(used, self.feature)
        row_start = np.arange(rows) * len(used)
        tree_start = np.arange(len(self.feature))[:, None] * self.feature.shape[1]
        node = np.zeros((len(self.feature), rows), dtype=np.int64)
        for _ in range(DEPTH):
            at = tree_start + node
            second = counts.take(row_start + column.take(at)) > self.threshold.take(at)
            node = np.where(self.feature.take(at) >= 0, 2 * node + 1 + second, node)
        return node


def stored_counts(features: pa.Array, counts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and count of every stored entry of a batch."""
    row = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy(zero_copy_only=False))
    return row, features.flatten().to_numpy(), counts.flatten().to_numpy()


def count_cells(trees: Trees, drawn: np.ndarray, size: int, factors: np.ndarray
                ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's rows by tree, node of the level, drawn feature and its count in the row, and class."""
    n_trees, n_nodes, n_drawn = drawn.shape
    first = n_nodes - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full((n_trees, n_nodes, size), -1, dtype=np.int16)
        np.put_along_axis(place, drawn, np.arange(n_drawn, dtype=np.int16)[None, None], axis=2)
        cells = np.zeros((n_trees, n_nodes, n_drawn, BINS, 2), dtype=np.int64)
        totals = np.zeros((n_trees, n_nodes, 2), dtype=np.int64)
        tree = np.arange(n_trees)[:, None]
        for batch in batches:
            key = batch["key"].to_numpy().view(np.uint64)
            positive = batch["positive"].to_numpy()
            row, feature, value = stored_counts(batch["indices"], batch["values"])
            node = trees.nodes_of(len(key), row, feature, value) - first
            times = _DRAWS.take(((key * factors[:, None]) >> np.uint64(48)).astype(np.int64)).astype(np.int64)
            times[node < 0] = 0
            node[node < 0] = 0
            np.add.at(totals, (tree, node, positive[None]), times)
            found = place.take(((tree * n_nodes + node) * size).take(row, axis=1) + feature)
            t, entry = np.divmod(np.flatnonzero(found >= 0), len(row))
            r = row[entry]
            n = node[t, r]
            bins = np.minimum(value[entry], BINS - 1).astype(np.int64)
            cell = np.ravel_multi_index((t, n, found[t, entry], bins, positive[r]), cells.shape)
            np.add.at(cells.reshape(-1), cell, times[t, r])
        cells[:, :, :, 0] = totals[:, :, None] - cells[:, :, :, 1:].sum(axis=3)
        t, n, d, b = np.nonzero(cells.any(axis=4))
        columns = t, n + first, drawn[t, n, d], b
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32()) for c in columns] + [pa.array(c) for c in cells[t, n, d, b].T.copy()],
            ["tree", "node", "feature", "bin", "negative", "positive"])

    return count


def best_splits(cells: DataFrame) -> DataFrame:
    """Per tree and node its classes and, as ``split``, the split that lowers the impurity most."""
    def purity(negative: Column, positive: Column) -> Column:
        return (negative * negative + positive * positive) / (negative + positive)

    values = Window.partitionBy("tree", "node", "feature")
    upwards = values.orderBy("bin")
    # Every task counts a cell once, so adding up before the shuffle would save nothing.
    sums = (cells.repartition("tree", "node").groupBy("tree", "node", "feature", "bin")
            .agg(*[F.sum(c).cast("double").alias(c) for c in ("negative", "positive")])
            .select("tree", "node", "feature", ((F.col("bin") + F.lead("bin").over(upwards)) / 2).alias("threshold"),
                    F.sum("negative").over(values).alias("negative"), F.sum("positive").over(values).alias("positive"),
                    F.sum("negative").over(upwards).alias("n"), F.sum("positive").over(upwards).alias("p")))
    n, p, negative, positive = (F.col(c) for c in ("n", "p", "negative", "positive"))
    gain = purity(n, p) + purity(negative - n, positive - p) - purity(negative, positive)
    # Of equal gains, the smallest feature and threshold win.
    split = F.when(F.col("threshold").isNotNull(), F.struct(
        gain.alias("gain"), (-F.col("feature")).alias("feature"), (-F.col("threshold")).alias("threshold"),
        (p / (n + p)).alias("first"), ((positive - p) / (negative - n + positive - p)).alias("second")))
    return sums.groupBy("tree", "node").agg(F.first(positive / (negative + positive)).alias("share"),
                                            F.max(split).alias("split"))


class SparseForest(Estimator, HasFeaturesCol, HasLabelCol, HasSeed):
    """Fits :class:`SparseForestModel` to labels 0 and 1 and sparse vectors of counts.

    ``keyCol`` tells the rows apart; a tree draws rows of one key equally often.
    """

    numTrees = Param(Params._dummy(), "numTrees", "Number of trees.", TypeConverters.toInt)
    keyCol = Param(Params._dummy(), "keyCol", "Column that tells the rows apart.", TypeConverters.toString)

    def __init__(self, keyCol: str, seed: int, numTrees: int = 20):
        super().__init__()
        self._set(keyCol=keyCol, seed=seed, numTrees=numTrees)

    def setLabelCol(self, value: str) -> SparseForest:
        return self._set(labelCol=value)

    def _fit(self, dataset: DataFrame) -> SparseForestModel:
        ship_package(dataset.sparkSession)
        vector = F.unwrap_udt(self.getFeaturesCol())
        rows = dataset.select(F.xxhash64(F.lit(self.getSeed()), self.getOrDefault("keyCol")).alias("key"),
                              (F.col(self.getLabelCol()) == 1).cast("long").alias("positive"),
                              vector["indices"].alias("indices"), vector["values"].alias("values"))
        head = dataset.select(vector["size"]).first()
        if head is None:
            raise ValueError("A forest needs at least one row to learn from.")
        n_trees, size = self.getOrDefault("numTrees"), head[0]
        n_drawn = math.ceil(math.sqrt(size))
        # Each tree draws for itself, so a smaller forest is the first trees of a larger one.
        random = [np.random.default_rng((self.getSeed(), tree)) for tree in range(n_trees)]
        factors = np.array([r.integers(2 ** 63, dtype=np.uint64) for r in random]) * np.uint64(2) + np.uint64(1)
        trees = Trees.unsplit(n_trees)
        for level in range(DEPTH):
            drawn = np.array([[r.choice(size, n_drawn, replace=False) for _ in range(2 ** level)] for r in random])
            cells = rows.mapInArrow(count_cells(trees, drawn, size, factors), _CELLS)
            if not trees.split(best_splits(cells).collect(), 1e-9):
                break
        return self._copyValues(SparseForestModel(trees))


class SparseForestModel(Model, HasFeaturesCol):
    """Adds ``rawPrediction``, the trees' summed shares of both classes, and ``prediction``."""

    def __init__(self, trees: Trees):
        super().__init__()
        self.trees = trees

    def first(self, trees: int) -> SparseForestModel:
        """The forest of the first ``trees`` trees, which is what a fit of only these gives."""
        return self._copyValues(SparseForestModel(self.trees.first(trees)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        trees = self.trees

        @F.arrow_udf("double")
        def positive(features: pa.Array, counts: pa.Array) -> pa.Array:
            node = trees.nodes_of(len(features), *stored_counts(features, counts))
            return pa.array(np.take_along_axis(trees.share, node, axis=1).sum(axis=0))

        vector, n_trees, share = F.unwrap_udt(self.getFeaturesCol()), len(trees.share), F.col("_positive")
        return (dataset.withColumn("_positive", positive(vector["indices"], vector["values"]))
                .withColumn("rawPrediction", array_to_vector(F.array(n_trees - share, share)))
                .withColumn("prediction", (share > n_trees / 2).cast("double"))
                .drop("_positive"))
