"""Score an archive of entries again after the model was retrained.

Each run writes a new version of the predictions table. A version counts once it is
complete, so readers keep the earlier one while a run is under way or if it fails.
"""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from chirpline.plans import training
from chirpline.plans.feeds import title_text
from chirpline.plans.posts import labeled_path, stop_words_of
from chirpline.plans.retraining import retrained_model
from chirpline.session import dataset_key, work_path
from chirpline.sources.tables import table_path
from chirpline.streaming.jobs import latest_version, run_new_entries


def both_predictions(archived: DataFrame, stop_words: list[str], old: PipelineModel, new: PipelineModel) -> DataFrame:
    """``text, old_prediction, new_prediction`` of each distinct cleaned title; empty ones are left out."""
    scored = title_text(archived, stop_words, ()).distinct()
    for model, name in ((old, "old_prediction"), (new, "new_prediction")):
        scored = training.predict(model, scored).withColumnRenamed("prediction", name).drop("margin")
    return scored


def predictions_root(spark: SparkSession, data_dir: str) -> str:
    """The folder that holds the versions of a data folder's predictions table."""
    return work_path(spark, "reclassified", dataset_key(table_path(data_dir, "feed_entries")))


def write_version(table: DataFrame, root: str) -> DataFrame:
    """Write ``table`` as the newest version under ``root`` and read it back.

    Versions are numbered by time, in milliseconds. Earlier ones stay as they are.
    """
    path = f"{root}/v={time.time_ns() // 1_000_000}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def newest_predictions(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The newest complete predictions table, or None before the first."""
    path = latest_version(spark, predictions_root(spark, data_dir), before=2**63)
    return None if path is None else spark.read.parquet(path)


def reclassify_archive(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Every distinct text of the archive with the current and the retrained model's class.

    ``archive`` is the folder into which a live job writes new entries; without one, the
    delivered entries are archived first. How the archive is split plays no part.
    """
    words = stop_words_of(spark, data_dir)
    old = training.load_model(training.saved_model(spark, labeled_path(data_dir), words))
    new = training.load_model(retrained_model(spark, data_dir, words))
    if archive is None:
        _, archived = run_new_entries(spark, data_dir)
    else:
        archived = spark.read.parquet(archive)
    return write_version(both_predictions(archived, words, old, new), predictions_root(spark, data_dir))
