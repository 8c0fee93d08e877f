"""Model search: five classifier families over hashed term counts.

Every search runs the same routine: texts are tokenized and hashed once per
feature count of the grid, then 3-fold cross-validation on the train side ranks
the classifier's settings by the exact mean area under the ROC curve of the raw
score, with up to 4 fits at a time.  Grid points that differ only in their number of
trees share one fit.  The winner
(the earliest grid point among those with the highest mean) is refit on the
whole train side and scored on the test side.

Folds come from a hash of the row id, so they are fixed under
repartitioning and need no extra pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpline.operators import metrics
from chirpline.operators.boosting import SparseBoosting
from chirpline.operators.forest import SparseForest
from chirpline.operators.split import hash_bucket, keyed_split
from chirpline.plans.posts import prepare_training_set
from chirpline.sources.tables import with_label

SEED = 28
FOLDS = 3
PARALLELISM = 4
# Rows per partition. Learners pass over short sparse rows very often, so each further task costs more than
# it saves. Boosted trees compute more per row and use idle cores from 20,000 rows a task on.
TREE_ROWS = 20_000
SPARSE_ROWS = 100_000
# Rows that one task ranks by score, at two numbers a row.
RANKED_ROWS = 500_000


@dataclass(frozen=True)
class Family:
    """A classifier family and its grid; ``grid`` keys are reported in this order."""

    name: str
    grid: tuple[tuple[str, tuple], ...]

    def estimator(self):
        if self.name == "logistic":
            return LogisticRegression(maxIter=100)
        if self.name == "boosting":
            return SparseBoosting()
        if self.name == "svm":
            return LinearSVC()
        if self.name == "forest":
            return SparseForest(keyCol="item_id", seed=SEED)
        if self.name == "bayes":
            return NaiveBayes(modelType="multinomial", smoothing=1.0)
        raise ValueError(self.name)


# The five searches and their grids (values in the order they are tried).
FAMILIES = {
    "logistic": Family("logistic", (("num_features", (1000, 2000, 5000, 10000)),
                                    ("reg_param", (0.1, 0.01, 1.0)))),
    "boosting": Family("boosting", (("num_features", (100, 1000)), ("max_iter", (1, 2, 5)))),
    "svm": Family("svm", (("num_features", (1000, 5000)), ("reg_param", (0.1, 0.01, 1.0)),
                          ("max_iter", (5, 10)))),
    "forest": Family("forest", (("num_features", (1000, 5000)), ("num_trees", (10, 5, 20)))),
    "bayes": Family("bayes", (("num_features", (1000, 5000)),)),
}

_PARAM_TYPES = {"num_features": "int", "reg_param": "double", "max_iter": "int", "num_trees": "int"}


def _setting(clf, name: str, value) -> tuple:
    """The classifier's parameter for a grid value; a feature count picks the column to read."""
    if name == "num_features":
        return clf.featuresCol, f"features_{value}"
    return getattr(clf, {"reg_param": "regParam", "max_iter": "maxIter", "num_trees": "numTrees"}[name]), value


def search_pipeline(family: Family) -> tuple[Pipeline, list, list[dict]]:
    """The family's classifier, its ``ParamMap`` grid and the same grid as plain values.

    The grid is the cartesian product in key order, first key slowest. Fit it on rows
    from :func:`with_features`.
    """
    clf = family.estimator().setLabelCol("label")
    points: list[dict] = [{}]
    for name, values in family.grid:
        points = [dict(p, **{name: v}) for p in points for v in values]
    param_maps = [dict(_setting(clf, k, v) for k, v in p.items()) for p in points]
    return Pipeline(stages=[clf]), param_maps, points


def with_features(df: DataFrame, family: Family) -> DataFrame:
    """``df`` with a column ``features_<n>`` of hashed term counts per feature count of the grid."""
    df = Tokenizer(inputCol="text", outputCol="tokens").transform(df)
    for n in dict(family.grid)["num_features"]:
        df = HashingTF(inputCol="tokens", outputCol=f"features_{n}", numFeatures=n).transform(df)
    return df.drop("tokens")


def with_folds(df: DataFrame, key_col: str, folds: int = FOLDS, fold_col: str = "fold") -> DataFrame:
    """Fold number from a hash of the key (salted so it is independent of the split)."""
    salted = F.concat(F.lit("fold:"), F.col(key_col).cast("string"))
    return df.withColumn(fold_col, F.pmod(hash_bucket(salted), F.lit(folds)).cast("int"))


def tree_count(clf) -> Param | None:
    """The setting for how many trees a learner grows, where more trees leave the first ones as they are."""
    if isinstance(clf, SparseBoosting):
        return clf.maxIter
    return clf.numTrees if isinstance(clf, SparseForest) else None


def points_by_fit(param_maps: list[dict], trees: Param | None) -> list[list[int]]:
    """Indices of the grid points that one fit serves, the one to fit first.

    Points that differ only in their number of trees share the fit with the most trees.
    """
    fits: dict = {}
    for i, params in enumerate(param_maps):
        fits.setdefault(frozenset((p, v) for p, v in params.items() if p != trees), []).append(i)
    return [sorted(same, key=lambda i: -param_maps[i].get(trees, 0)) for same in fits.values()]


def cross_validate(train: DataFrame, pipeline: Pipeline, param_maps: list,
                   folds: int = FOLDS, parallelism: int = PARALLELISM,
                   fold_col: str = "fold") -> CrossValidatorModel:
    """Mean fold AUC per grid point; the best point refit on all of ``train``.

    ``train`` should be cached. Folds are read from it as they are, without copies of
    their own, and fits of different folds run side by side.
    """
    sizes = dict(train.groupBy(fold_col).count().collect())
    if set(sizes) != set(range(folds)):
        raise ValueError(f"Fold numbers must be 0 to {folds - 1}, with rows in each, but are {set(sizes)}.")

    @inheritable_thread_target(train.sparkSession)
    def fold_metrics(task: tuple[int, list[int]]) -> dict[tuple[int, int], float]:
        fold, fitted = task
        model = pipeline.fit(train.where(F.col(fold_col) != fold), param_maps[fitted[0]]).stages[-1]
        found = {}
        for i in fitted:
            part = model if i == fitted[0] else model.first(param_maps[i][trees])
            scored = part.transform(train.where(F.col(fold_col) == fold)).select(
                "label", vector_to_array("rawPrediction")[1].alias("score"))
            found[i, fold] = metrics.area_by_ranges(scored, math.ceil(sizes[fold] / RANKED_ROWS), "score")
        return found

    trees = tree_count(pipeline.getStages()[-1])
    values = {}
    with ThreadPoolExecutor(parallelism) as pool:
        for found in pool.map(fold_metrics, [(fold, fitted) for fitted in points_by_fit(param_maps, trees)
                                             for fold in range(folds)]):
            values |= found
    means = [sum(values[i, fold] for fold in range(folds)) / folds for i in range(len(param_maps))]
    return CrossValidatorModel(pipeline.fit(train, param_maps[best_index(means)]), means)


def best_index(mean_metrics: Sequence[float]) -> int:
    """Index of the highest mean metric; the earliest grid point wins ties."""
    best = 0
    for i, m in enumerate(mean_metrics):
        if m > mean_metrics[best]:
            best = i
    return best


def best_grid_point(spark: SparkSession, points: list[dict], mean_metrics: Sequence[float]
                    ) -> DataFrame:
    """``grid_index, params, mean_metric`` of the winning grid point as one row.

    The per-point metrics are a short list (one value per grid point); the
    ranking runs as a window over that small table.
    """
    rows = [(i, ", ".join(f"{k}={v}" for k, v in p.items()), float(m))
            for i, (p, m) in enumerate(zip(points, mean_metrics))]
    df = spark.createDataFrame(rows, "grid_index int, params string, mean_metric double")
    order = Window.orderBy(F.col("mean_metric").desc(), F.col("grid_index").asc())
    return df.withColumn("_r", F.row_number().over(order)).where("_r = 1").drop("_r")


def in_even_partitions(train: DataFrame, family: Family) -> DataFrame:
    """``train`` in as many partitions as the family's learner does well with."""
    trees = family.name in ("boosting", "forest")
    rows = train.count()
    needed = math.ceil(rows / SPARSE_ROWS) or 1
    if family.name == "boosting":
        needed = max(needed, min(math.ceil(rows / TREE_ROWS), train.sparkSession.sparkContext.defaultParallelism))
    if needed > train.rdd.getNumPartitions():
        return train.repartition(needed)
    return train if trees else train.coalesce(needed)


def labeled_split(spark: SparkSession, data_dir: str
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The cached labeled rows and their train and test sides.

    Rows are ``item_id, text, label`` (label 0 or 1) with ``side`` and
    ``fold``; callers release the cached rows once their results are built.
    """
    prepared = with_label(keyed_split(prepare_training_set(spark, data_dir), "item_id"))
    rows = (prepared.where(F.col("label").isin(0, 1))
            .select("item_id", F.coalesce("text", F.lit("")).alias("text"),
                    F.col("label").cast("double").alias("label"), "side"))
    rows = with_folds(rows, "item_id").persist()
    return rows, rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")


def validated(train: DataFrame, family: Family):
    """The cross-validated model of a family and its grid points; features are cached meanwhile."""
    pipeline, param_maps, points = search_pipeline(family)
    hashed = with_features(in_even_partitions(train, family), family).persist()
    try:
        return cross_validate(hashed, pipeline, param_maps), points
    finally:
        hashed.unpersist()


def search(spark: SparkSession, family: Family, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row per grid point: the grid values, ``mean_auc``, ``is_best`` and test metrics."""
    cv_model, points = validated(train, family)
    means = list(cv_model.avgMetrics)
    best = best_index(means)
    report = metrics.summary(cv_model.bestModel.transform(with_features(test, family))).first()
    rows = []
    for i, (p, m) in enumerate(zip(points, means)):
        is_best = i == best
        rows.append((*p.values(), float(m), is_best,
                     report["accuracy"] if is_best else None,
                     report["precision"] if is_best else None,
                     report["recall"] if is_best else None))
    schema = ", ".join([f"{k} {_PARAM_TYPES[k]}" for k, _ in family.grid] +
                       ["mean_auc double", "is_best boolean", "test_accuracy double",
                        "test_precision double", "test_recall double"])
    return spark.createDataFrame(rows, schema)


def tune(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    rows, train, test = labeled_split(spark, data_dir)
    report = search(spark, FAMILIES[family], train, test)
    rows.unpersist()
    return report


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (100 iterations) over feature count x regularization."""
    return tune(spark, data_dir, "logistic")


def tune_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees over feature count x iterations."""
    return tune(spark, data_dir, "boosting")


def tune_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM over feature count x regularization x iterations."""
    return tune(spark, data_dir, "svm")


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest over feature count x tree count."""
    return tune(spark, data_dir, "forest")


def tune_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1.0) over feature count."""
    return tune(spark, data_dir, "bayes")


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five searches on one cached split; one row per family ranked by test accuracy."""
    cached, train, test = labeled_split(spark, data_dir)
    rows = []
    for name, family in FAMILIES.items():
        best = search(spark, family, train, test).where("is_best").first()
        params = ", ".join(f"{k}={best[k]}" for k, _ in family.grid)
        rows.append((name, params, best["mean_auc"], best["test_accuracy"],
                     best["test_precision"], best["test_recall"]))
    cached.unpersist()
    df = spark.createDataFrame(rows, "family string, best_params string, mean_auc double, "
                                     "test_accuracy double, test_precision double, "
                                     "test_recall double")
    rank = F.rank().over(Window.orderBy(F.col("test_accuracy").desc_nulls_last()))
    return df.withColumn("rank", rank.cast("int"))


def cross_validate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic search on the production pipeline's grid: per-point mean AUC and the winner."""
    rows, train, _ = labeled_split(spark, data_dir)
    family = Family("svm", (("num_features", (1000, 5000)), ("reg_param", (0.01, 0.1))))
    model, points = validated(train, family)
    rows.unpersist()
    means = list(model.avgMetrics)
    best = best_index(means)
    report = [(i, ", ".join(f"{k}={v}" for k, v in p.items()), float(m), i == best)
            for i, (p, m) in enumerate(zip(points, means))]
    return spark.createDataFrame(report, "grid_index int, params string, mean_auc double, "
                                         "is_best boolean")


def best_grid_point_of_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning grid point of the logistic search as one row."""
    rows, train, _ = labeled_split(spark, data_dir)
    model, points = validated(train, FAMILIES["logistic"])
    rows.unpersist()
    return best_grid_point(spark, points, list(model.avgMetrics))
