"""Train the sentiment model again with what judges answered.

The retrained model is saved beside the current one and never replaces it, so the two can
be compared before anyone switches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.functions.text import clean_text, java_trim
from chirpline.operators import metrics
from chirpline.plans import training
from chirpline.plans.feeds import computed_once, drop_empty
from chirpline.plans.judged import judged
from chirpline.plans.posts import labeled_path, stop_words_of
from chirpline.sources.tables import table_path

RETRAINED = "retrained"


def judged_texts(judgements: DataFrame, stop_words: list[str]) -> DataFrame:
    """``text, label``: each distinct cleaned text with the answer that most judgements give.

    Every judgement counts, also repeats of one judge. Texts without an answer or with as
    many for 0 as for 1 are left out, and so are those that cleaning leaves empty.
    """
    answered = judgements.where(F.col("human_label").isin(0, 1))
    text = clean_text(java_trim("post_text"), stop_words)
    texts = drop_empty(answered.select("human_label", computed_once(text, "text")))
    lead = F.sum(F.when(F.col("human_label") == 1, 1).otherwise(-1))
    return (texts.groupBy("text").agg(lead.alias("lead")).where(F.col("lead") != 0)
            .select("text", (F.col("lead") > 0).cast("double").alias("label")))


def _state(spark: SparkSession, data_dir: str, stop_words: list[str]) -> str:
    """Changes when the labeled posts, the judgements or the stop words do."""
    return " ".join(training.dataset_state(spark, path, stop_words)
                    for path in (labeled_path(data_dir), table_path(data_dir, "judged_posts")))


def _retrain(spark: SparkSession, data_dir: str, stop_words: list[str]) -> tuple[str, DataFrame, int, int]:
    """Fit and save the retrained model.

    Returns its path, the prepared posts, and the training rows without and with judged texts.
    """
    prepared = training.prepare_training_set(spark, labeled_path(data_dir), stop_words)
    # Posts of both sides are left out: a test post must not be learned from.
    added = judged_texts(judged(spark, data_dir), stop_words).join(
        prepared.where(F.length("text") > 0).select("text"), "text", "left_anti")
    known = training.side_rows(prepared, "train").withColumn("judged", F.lit(False))
    rows = known.unionByName(added.withColumn("judged", F.lit(True))).persist()
    n_all, n_judged = rows.agg(F.count(F.lit(1)), F.count_if("judged")).first()
    model = training.production_pipeline().fit(rows)
    rows.unpersist()
    path = training.model_path(spark, labeled_path(data_dir), RETRAINED)
    training.save_model(model, path, _state(spark, data_dir, stop_words))
    return path, prepared, n_all - n_judged, n_all


def retrained_model(spark: SparkSession, data_dir: str, stop_words: list[str]) -> str:
    """Path of the retrained model; trained first if missing, unfinished or out of date."""
    path = training.model_path(spark, labeled_path(data_dir), RETRAINED)
    if training.trained_on(spark, path) != _state(spark, data_dir, stop_words):
        _retrain(spark, data_dir, stop_words)
    return path


def retrain_with_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the judges' answers added, save the model under its own name, compare.

    One row for the ``current`` and one for the ``retrained`` model: ``model, n_rows`` (rows
    it was trained on), ``n_test`` and its ``accuracy`` on the same held-out posts (NULL
    without any). The current model is trained only if there is none for these posts.
    """
    words = stop_words_of(spark, data_dir)
    current = training.saved_model(spark, labeled_path(data_dir), words)
    retrained, prepared, n_current, n_retrained = _retrain(spark, data_dir, words)
    test = training.side_rows(prepared, "test")

    def report(name: str, path: str, n_rows: int) -> DataFrame:
        scored = training.predict(training.load_model(path), test)
        return metrics.accuracy(scored).select(
            F.lit(name).alias("model"), F.lit(n_rows).cast("bigint").alias("n_rows"),
            F.col("n").alias("n_test"), "accuracy")

    return report("current", current, n_current).unionByName(report(RETRAINED, retrained, n_retrained))
