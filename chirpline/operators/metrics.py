"""Binary classification quality from (score, label) pairs.

Every metric starts from one pre-aggregated table: per distinct score, the
number of positive (label 1) and negative rows.  With hard predictions that
table has two rows whatever the data size.  Running counts over scores, high
to low, come from :func:`running_aggregate`, which never gathers all scores
into one task.

For a threshold ``t``, ``tp(t)`` and ``fp(t)`` count positive and negative
rows scoring ``>= t``:

* precision(t) = tp / (tp + fp)
* recall(t)    = tp / P, or 0.0 when there are no positives
* ROC area     = trapezoids joining (0,0), every threshold's (fp/N, tp/P) and
  (1,1); equal scores form one step.  Each threshold's step adds
  ``neg_t * (2 tp(t) - pos_t) / (2 P N)``, so the area is a plain sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpline.operators.running import running_aggregate


def prediction_pairs(df: DataFrame, prediction_col: str = "prediction",
                     label_col: str = "label", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep..., prediction, label`` as doubles."""
    return df.select(*keep, F.col(prediction_col).cast("double").alias("prediction"),
                     F.col(label_col).cast("double").alias("label"))


def score_counts(pairs: DataFrame, score_col: str = "prediction",
                 label_col: str = "label") -> DataFrame:
    """``score, pos, neg`` per distinct score (a map-side combined aggregate)."""
    is_pos = (F.col(label_col) == 1).cast("long")
    return (pairs.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
            .groupBy(F.col(score_col).cast("double").alias("score"))
            .agg(F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg")))


def threshold_table(pairs: DataFrame, score_col: str = "prediction",
                    label_col: str = "label") -> DataFrame:
    """``threshold, pos, neg, tp, fp, n_pos, n_neg`` for every distinct score.

    The counts per score are written to the checkpoint folder once; the cut points,
    the running sums and the totals all read them there, so scores that come from a
    model are computed a single time.
    """
    counts = score_counts(pairs, score_col, label_col).checkpoint()
    running = running_aggregate(counts, "score", ["pos", "neg"], how="sum", descending=True)
    totals = counts.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    # One-row totals table: a proven-small broadcast.
    return (running.crossJoin(F.broadcast(totals))
            .select(F.col("score").alias("threshold"), "pos", "neg",
                    F.col("run_pos").alias("tp"), F.col("run_neg").alias("fp"),
                    "n_pos", "n_neg"))


def _precision(tp, fp):
    return F.try_divide(tp.cast("double"), (tp + fp).cast("double"))


def _recall(tp, n_pos):
    return F.coalesce(F.try_divide(tp.cast("double"), n_pos.cast("double")), F.lit(0.0))


def precision_by_threshold(pairs: DataFrame, score_col: str = "prediction",
                           label_col: str = "label") -> DataFrame:
    t = threshold_table(pairs, score_col, label_col)
    return t.select("threshold", _precision(F.col("tp"), F.col("fp")).alias("precision"))


def recall_by_threshold(pairs: DataFrame, score_col: str = "prediction",
                        label_col: str = "label") -> DataFrame:
    t = threshold_table(pairs, score_col, label_col)
    return t.select("threshold", _recall(F.col("tp"), F.col("n_pos")).alias("recall"))


def _auc_from_table(t: DataFrame) -> DataFrame:
    step = F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos")).cast("double")
    area = F.sum(step) / (2.0 * F.first("n_pos").cast("double") * F.first("n_neg").cast("double"))
    ok = (F.first("n_pos") > 0) & (F.first("n_neg") > 0)
    return t.agg(F.when(ok, area).alias("auc"))


def area_under_roc(pairs: DataFrame, score_col: str = "prediction",
                   label_col: str = "label") -> DataFrame:
    """One row, ``auc``; NULL when there are no positives or no negatives."""
    return _auc_from_table(threshold_table(pairs, score_col, label_col))


def area_by_ranges(pairs: DataFrame, ranges: int, score_col: str = "prediction",
                   label_col: str = "label") -> float:
    """The exact area under the ROC curve as a number, in one shuffle.

    For callers that need very many areas. Rows are dealt to ``ranges`` tasks by score.
    Each task counts its pairs of a positive above a negative, ties as half; pairs of
    different ranges follow from the ranges' totals. Without negatives the area is 1,
    without positives 0.
    """
    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"score": [], "positive": []}, dtype=float), *batches])
        if len(rows):
            scores, place = np.unique(rows["score"].to_numpy(), return_inverse=True)
            pos = np.bincount(place, rows["positive"].to_numpy())
            neg = np.bincount(place) - pos
            yield pd.DataFrame({"least": [scores[0]], "pos": [pos.sum()], "neg": [neg.sum()],
                                "ordered": [(pos * (np.cumsum(neg) - neg / 2)).sum()]})

    found = (pairs.select(F.col(score_col).cast("double").alias("score"),
                          (F.col(label_col) == 1).cast("double").alias("positive"))
             .repartitionByRange(ranges, "score")
             .mapInPandas(count_pairs, "least double, pos double, neg double, ordered double"))
    n_pos = n_neg = ordered = 0.0
    for r in found.orderBy("least").collect():
        ordered += r["ordered"] + r["pos"] * n_neg
        n_pos, n_neg = n_pos + r["pos"], n_neg + r["neg"]
    return ordered / (n_pos * n_neg) if n_pos and n_neg else float(n_pos > 0)


def threshold_curve(pairs: DataFrame, score_col: str, label_col: str = "label") -> DataFrame:
    """``threshold, precision, recall, auc`` with the area repeated on every row."""
    t = threshold_table(pairs, score_col, label_col)
    # The area is one number; it travels back into the plan as a literal.
    auc = _auc_from_table(t).first()["auc"]
    return t.select("threshold", _precision(F.col("tp"), F.col("fp")).alias("precision"),
                    _recall(F.col("tp"), F.col("n_pos")).alias("recall"),
                    F.lit(auc).cast("double").alias("auc"))


def accuracy(pairs: DataFrame, prediction_col: str = "prediction",
             label_col: str = "label") -> DataFrame:
    """One row: ``n`` and ``accuracy`` (NULL when there are no pairs)."""
    hit = (F.col(prediction_col) == F.col(label_col)).cast("double")
    return pairs.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def summary(pairs: DataFrame, prediction_col: str = "prediction",
            label_col: str = "label") -> DataFrame:
    """One row: ``n, accuracy, precision, recall, auc`` of hard 0/1 predictions.

    Precision and recall are those of class 1 at threshold 1.0; the area is
    that of the hard predictions as scores.
    """
    p = F.col(prediction_col).cast("double")
    y = F.col(label_col).cast("double")
    base = pairs.select(p.alias("p"), y.alias("y"))
    tp = F.sum(((F.col("p") == 1) & (F.col("y") == 1)).cast("long"))
    fp = F.sum(((F.col("p") == 1) & (F.col("y") != 1)).cast("long"))
    fn = F.sum(((F.col("p") != 1) & (F.col("y") == 1)).cast("long"))
    tn = F.sum(((F.col("p") != 1) & (F.col("y") != 1)).cast("long"))
    counts = base.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("p") == F.col("y")).cast("double"))
                      .alias("accuracy"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
                      tn.alias("tn"))
    n_pos = F.col("tp") + F.col("fn")
    n_neg = F.col("fp") + F.col("tn")
    # Two-point ROC: (fpr, tpr) at threshold 1.0, then (1, 1).
    fpr = F.try_divide(F.col("fp").cast("double"), n_neg.cast("double"))
    tpr = F.try_divide(F.col("tp").cast("double"), n_pos.cast("double"))
    auc = fpr * tpr / 2 + (1 - fpr) * (tpr + 1) / 2
    return counts.select(
        "n", "accuracy",
        F.when(F.col("tp") + F.col("fp") > 0, _precision(F.col("tp"), F.col("fp"))).alias("precision"),
        _recall(F.col("tp"), n_pos).alias("recall"),
        F.when((n_pos > 0) & (n_neg > 0), auc).alias("auc"))


def confusion(df: DataFrame, predicted_col: str, actual_col: str) -> DataFrame:
    """Rows per (predicted, actual) pair present, NULL actual kept as its own group."""
    return df.groupBy(predicted_col, actual_col).agg(F.count(F.lit(1)).alias("n"))


def agreement_by(df: DataFrame, group_col: str, predicted_col: str, actual_col: str) -> DataFrame:
    """Per group: ``n`` judged rows, ``agree`` matches and ``accuracy``."""
    judged = df.where(F.col(actual_col).isNotNull())
    agree = F.sum((F.col(predicted_col) == F.col(actual_col)).cast("long"))
    return (judged.groupBy(group_col)
            .agg(F.count(F.lit(1)).alias("n"), agree.alias("agree"))
            .withColumn("accuracy", F.col("agree") / F.col("n")))
