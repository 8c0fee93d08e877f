"""Gradient-boosted trees for two classes over long, sparse rows of counts.

MLlib's ``GBTClassifier`` keeps a number per row and feature for every fit, which outgrows memory
long before the rows' few words do.  This learner reads only the stored counts, like the forest of
:mod:`chirpline.operators.forest`.  Its settings are MLlib's: log loss, regression trees of five
levels over all features, 32 bins, and a step of 0.1 after the first tree.

A tree grows by a level per pass over the rows.  Tasks add up what the trees so far leave to be
explained, by node, feature and count; Spark merges these sums and picks each node's best split.
The sums are whole numbers, so a fit doesn't depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpline.operators.forest import _CELLS, BINS, DEPTH, Trees, best_splits, stored_counts
from chirpline.session import ship_package

STEP = 0.1
# A row's weight in the sums. A residual r counts as (1 + r) / 2 of a positive row and (1 - r) / 2 of a
# negative one: the split that then lowers the Gini impurity most is the one that lowers r's variance most.
UNIT = 2 ** 20
_BLOCKS = "positive array<tinyint>, row array<int>, feature array<int>, count array<tinyint>"


def margins(trees: Trees, node: np.ndarray) -> np.ndarray:
    """The boosted score of rows that end at ``node`` of each tree; above 0 means positive."""
    means = 2 * np.take_along_axis(trees.share, node, axis=1) - 1
    return means[:1].sum(axis=0) + STEP * means[1:].sum(axis=0)


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A batch of rows as one row of long arrays, which later passes read many times faster."""
    for batch in batches:
        row, feature, value = stored_counts(batch["indices"], batch["values"])
        columns = (batch["positive"].to_numpy().astype(np.int8), row.astype(np.int32), feature,
                   np.minimum(value, BINS - 1).astype(np.int8))
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns],
            ["positive", "row", "feature", "count"])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].values.to_numpy() for column in batch.columns)


def count_residuals(trees: Trees, level: int, size: int
                    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's residuals by node of the last tree's ``level``, feature and its count in the row."""
    last, n_nodes = len(trees.share) - 1, 2 ** level
    first = n_nodes - 1
    grown = trees.first(last)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((2, n_nodes, size, BINS), dtype=np.int64)
        totals = np.zeros((2, n_nodes), dtype=np.int64)
        for positive, row, feature, value in unpacked(batches):
            sign = 2.0 * positive - 1
            nodes = trees.nodes_of(len(sign), row, feature, value)
            residual = 4 * sign / (1 + np.exp(2 * sign * margins(grown, nodes[:last]))) if last else sign
            weights = np.rint((1 + residual) / 2 * UNIT).astype(np.int64)
            node = nodes[last] - first
            entry = np.flatnonzero(node[row] >= 0)
            cell = (node[row[entry]] * size + feature[entry]) * BINS + value[entry]
            here = np.flatnonzero(node >= 0)
            for side, weight in enumerate((UNIT - weights, weights)):
                np.add.at(totals[side], node[here], weight[here])
                np.add.at(cells[side].reshape(-1), cell, weight[row[entry]])
        cells[:, :, :, 0] = totals[:, :, None] - cells[:, :, :, 1:].sum(axis=3)
        n, f, b = np.nonzero(cells.any(axis=0))
        columns = np.full(len(n), last), n + first, f, b
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32()) for c in columns] + [pa.array(side[n, f, b]) for side in cells],
            ["tree", "node", "feature", "bin", "negative", "positive"])

    return count


class SparseBoosting(Estimator, HasFeaturesCol, HasLabelCol, HasMaxIter):
    """Fits :class:`SparseBoostingModel`, of ``maxIter`` trees, to labels 0 and 1 and sparse vectors of counts."""

    def __init__(self, maxIter: int = 20):
        super().__init__()
        self._set(maxIter=maxIter)

    def setLabelCol(self, value: str) -> SparseBoosting:
        return self._set(labelCol=value)

    def _fit(self, dataset: DataFrame) -> SparseBoostingModel:
        ship_package(dataset.sparkSession)
        vector = F.unwrap_udt(self.getFeaturesCol())
        rows = dataset.select((F.col(self.getLabelCol()) == 1).cast("long").alias("positive"),
                              vector["indices"].alias("indices"), vector["values"].alias("values"))
        head = dataset.select(vector["size"]).first()
        if head is None:
            raise ValueError("Boosted trees need at least one row to learn from.")
        blocks = rows.mapInArrow(packed, _BLOCKS).persist()
        trees = Trees.unsplit(0)
        try:
            for _ in range(self.getMaxIter()):
                trees = trees.followed_by(Trees.unsplit(1))
                for level in range(DEPTH):
                    cells = blocks.mapInArrow(count_residuals(trees, level, head[0]), _CELLS)
                    # Less than one unit of gain is rounding.
                    if not trees.split(best_splits(cells).collect(), 1.0):
                        break
        finally:
            blocks.unpersist()
        return self._copyValues(SparseBoostingModel(trees))


class SparseBoostingModel(Model, HasFeaturesCol):
    """Adds ``rawPrediction``, the negated and the plain boosted score, and ``prediction``."""

    def __init__(self, trees: Trees):
        super().__init__()
        self.trees = trees

    def first(self, trees: int) -> SparseBoostingModel:
        """The model after ``trees`` iterations, which is what a fit of only these gives."""
        return self._copyValues(SparseBoostingModel(self.trees.first(trees)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        trees = self.trees

        @F.arrow_udf("double")
        def margin(features: pa.Array, counts: pa.Array) -> pa.Array:
            return pa.array(margins(trees, trees.nodes_of(len(features), *stored_counts(features, counts))))

        vector, score = F.unwrap_udt(self.getFeaturesCol()), F.col("_margin")
        return (dataset.withColumn("_margin", margin(vector["indices"], vector["values"]))
                .withColumn("rawPrediction", array_to_vector(F.array(-score, score)))
                .withColumn("prediction", (score > 0).cast("double"))
                .drop("_margin"))
