"""Model jobs: train and save, score with the saved model, held-out quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.operators import metrics
from chirpline.operators.split import keyed_split
from chirpline.plans import training
from chirpline.plans.posts import labeled_path, prepare_training_set, stop_words_of
from chirpline.session import dataset_key, run_path
from chirpline.sources.tables import read_table, table_path, with_label


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the production model on the train side, save it (overwriting), report it."""
    _, path, n_rows, _ = training.train_and_save(spark, labeled_path(data_dir),
                                                 stop_words_of(spark, data_dir))
    return spark.createDataFrame(
        [(n_rows, training.NUM_FEATURES, training.MAX_ITER, training.REG_PARAM, path)],
        "n_rows bigint, num_features int, max_iter int, reg_param double, model_path string")


def _test_side(prepared: DataFrame) -> DataFrame:
    return (with_label(keyed_split(prepared, "item_id"))
            .where((F.col("side") == "test") & F.col("label").isin(0, 1)))


def train_and_score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, split, train and save, reload, then score the labeled test side."""
    _, saved, _, prepared = training.train_and_save(spark, labeled_path(data_dir),
                                                    stop_words_of(spark, data_dir))
    model = training.load_model(saved)
    test = _test_side(prepared).select("item_id", "label", "text")
    return training.predict(model, test).select("item_id", "label", "text", "prediction")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's saved model once and score every prepared text."""
    path = labeled_path(data_dir)
    model = training.load_model(training.saved_model(spark, path, stop_words_of(spark, data_dir)))
    prepared = prepare_training_set(spark, data_dir).select("item_id", "text")
    return training.predict(model, prepared)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n, accuracy, precision, recall, auc`` of the production model on held-out posts."""
    scored = train_and_score_holdout(spark, data_dir)
    return metrics.summary(scored, "prediction", "label")


def margin_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of class 1 at every distinct margin of the held-out posts."""
    path = labeled_path(data_dir)
    words = stop_words_of(spark, data_dir)
    model = training.load_model(training.saved_model(spark, path, words))
    prepared = training.prepare_training_set(spark, path, words)
    scored = training.predict(model, _test_side(prepared).select("item_id", "label", "text"))
    return metrics.threshold_curve(scored, "margin", "label")


def flagged_by_source_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document source, held-out documents the model flags as toxic.

    Documents join their labels on ``doc_id``; text is cleaned and repeats
    blanked in ``doc_id`` order; ids with ``doc_id % 10 < 7`` train the
    production model on ``toxic``; the rest are scored.
    """
    words = stop_words_of(spark, data_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    # Join first so only labeled documents are cleaned.
    joined = docs.join(labels, "doc_id")
    # Written once to the shared folder: training and scoring both read it.
    path = run_path(spark, "prepared-documents", dataset_key(table_path(data_dir, "documents")))
    prepared = training.prepare_posts(joined, words, id_col="doc_id", stage_path=path + "-cleaned")
    prepared.write.mode("overwrite").parquet(path)
    prepared = spark.read.parquet(path)
    is_train = F.pmod(F.col("doc_id"), F.lit(10)) < 7
    model = training.train_model(prepared.where(is_train))
    scored = training.predict(model, prepared.where(~is_train))
    return scored.groupBy("source", "prediction").agg(F.count(F.lit(1)).alias("n_docs"))
