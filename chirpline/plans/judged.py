"""Quality of a deployed model from hand-judged feed entries.

A judgement pairs the model's class with a judge's class; skipped
judgements (no human class) are kept apart.  Every judgement counts, also
repeats of one entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.functions.text import clean_text, java_trim
from chirpline.operators import metrics
from chirpline.plans import training
from chirpline.plans.posts import labeled_path, stop_words_of
from chirpline.sources.tables import read_table


def judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "judged_posts")


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``judgement_id, prediction, label`` for every judgement with a human class."""
    df = judged(spark, data_dir).where(F.col("human_label").isNotNull())
    return metrics.prediction_pairs(df, "model_label", "human_label", keep=("judgement_id",))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the judged pairs, every distinct score a threshold."""
    return metrics.area_under_roc(prediction_pairs(spark, data_dir))


def precision_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of class 1 at every distinct score of the judged pairs."""
    return metrics.precision_by_threshold(prediction_pairs(spark, data_dir))


def recall_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of class 1 at every distinct score of the judged pairs."""
    return metrics.recall_by_threshold(prediction_pairs(spark, data_dir))


def pair_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n, accuracy`` of the judged pairs."""
    return metrics.accuracy(prediction_pairs(spark, data_dir))


def judged_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (model_label, human_label), skipped judgements as a NULL group."""
    return metrics.confusion(judged(spark, data_dir), "model_label", "human_label")


def judged_sample_agreement_by_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per judge: judgements with a class, agreements with the model, and their share."""
    return metrics.agreement_by(judged(spark, data_dir), "judge", "model_label", "human_label")


def judged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hand check with the saved model's present class beside the judge's.

    ``judgement_id, model_estimate, our_estimate`` (NULL if skipped), ``original`` and
    ``processed``, the cleaned text that the model saw.
    """
    words = stop_words_of(spark, data_dir)
    model = training.load_model(training.saved_model(spark, labeled_path(data_dir), words))
    texts = judged(spark, data_dir).select(
        "judgement_id", F.col("human_label").alias("our_estimate"), F.col("post_text").alias("original"),
        clean_text(java_trim("post_text"), words).alias("processed"))
    return training.predict(model, texts, "processed").select(
        "judgement_id", F.col("prediction").cast("int").alias("model_estimate"), "our_estimate",
        "original", "processed")


# Reference SQL (DuckDB, tables as views under their names) for tests of the jobs above.
JUDGED_PAIRS_SQL = """
SELECT judgement_id, CAST(model_label AS DOUBLE) AS prediction, CAST(human_label AS DOUBLE) AS label
FROM judged_posts WHERE human_label IS NOT NULL
"""

PAIR_ACCURACY_SQL = """
SELECT count(*) AS n, avg(CASE WHEN model_label = human_label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM judged_posts WHERE human_label IS NOT NULL
"""

PRECISION_AT_EACH_SCORE_SQL = """
WITH p AS (SELECT CAST(model_label AS DOUBLE) AS s, CAST(human_label AS DOUBLE) AS y
           FROM judged_posts WHERE human_label IS NOT NULL)
SELECT t.threshold,
       (SELECT count(*) FROM p WHERE s >= t.threshold AND y = 1)::DOUBLE
       / (SELECT count(*) FROM p WHERE s >= t.threshold) AS precision
FROM (SELECT DISTINCT s AS threshold FROM p) t
"""

RECALL_AT_EACH_SCORE_SQL = """
WITH p AS (SELECT CAST(model_label AS DOUBLE) AS s, CAST(human_label AS DOUBLE) AS y
           FROM judged_posts WHERE human_label IS NOT NULL)
SELECT t.threshold,
       coalesce((SELECT count(*) FROM p WHERE s >= t.threshold AND y = 1)::DOUBLE
                / nullif((SELECT count(*) FROM p WHERE y = 1), 0), 0.0) AS recall
FROM (SELECT DISTINCT s AS threshold FROM p) t
"""

ROC_AREA_SQL = """
WITH p AS (SELECT CAST(model_label AS DOUBLE) AS s, CAST(human_label AS DOUBLE) AS y
           FROM judged_posts WHERE human_label IS NOT NULL),
tot AS (SELECT sum(CASE WHEN y = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos,
               sum(CASE WHEN y = 1 THEN 0 ELSE 1 END)::DOUBLE AS neg FROM p),
pts AS (SELECT t.threshold,
               (SELECT count(*) FROM p WHERE s >= t.threshold AND y = 1) / nullif(tot.pos, 0) AS tpr,
               (SELECT count(*) FROM p WHERE s >= t.threshold AND y <> 1) / nullif(tot.neg, 0) AS fpr
        FROM (SELECT DISTINCT s AS threshold FROM p) t, tot),
seg AS (SELECT fpr, tpr, lag(fpr, 1, 0.0) OVER (ORDER BY threshold DESC) AS pf,
               lag(tpr, 1, 0.0) OVER (ORDER BY threshold DESC) AS pt FROM pts)
SELECT CASE WHEN (SELECT pos FROM tot) > 0 AND (SELECT neg FROM tot) > 0
            THEN sum((fpr - pf) * (tpr + pt) / 2) END AS auc
FROM seg
"""

CONFUSION_COUNTS_SQL = """
SELECT model_label, human_label, count(*) AS n FROM judged_posts GROUP BY model_label, human_label
"""

AGREEMENT_BY_JUDGE_SQL = """
SELECT judge, count(*) AS n, sum(CASE WHEN model_label = human_label THEN 1 ELSE 0 END) AS agree,
       sum(CASE WHEN model_label = human_label THEN 1 ELSE 0 END)::DOUBLE / count(*) AS accuracy
FROM judged_posts WHERE human_label IS NOT NULL GROUP BY judge
"""
