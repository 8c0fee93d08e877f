"""Retraining with judgements and scoring the archive again. Small rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from chirpline.plans import models, posts, retraining, training
from chirpline.streaming import jobs, reclassify


def test_most_judgements_decide(spark):
    rows = [("Good door", 1), (" good DOOR #x ", 1), ("good door", 0), ("cold rain", 0), ("warm tea", 1),
            ("warm tea", 0), ("skipped post", None), (None, 1), ("#x", 1)]
    got = retraining.judged_texts(spark.createDataFrame(rows, "post_text string, human_label int"), ["the"])
    assert {tuple(r) for r in got.collect()} == {("good door", 1.0), ("cold rain", 0.0)}
    assert retraining.judged_texts(spark.createDataFrame([], "post_text string, human_label int"), []).count() == 0


def test_retrained_model_stands_beside_the_current(spark, sf001):
    words = posts.stop_words_of(spark, sf001)
    current = training.saved_model(spark, posts.labeled_path(sf001), words)
    marker, fs = training.hadoop_path(spark, f"{current}/{training.FINISHED}")
    written = fs.getFileStatus(marker).getModificationTime()
    got = {r["model"]: r for r in retraining.retrain_with_judgements(spark, sf001).collect()}
    assert fs.getFileStatus(marker).getModificationTime() == written
    prepared = posts.prepare_training_set(spark, sf001)
    known = {r["text"] for r in prepared.select("text").collect()}
    judged = spark.read.parquet(f"{sf001}/judged_posts.parquet")
    added = [r for r in retraining.judged_texts(judged, words).collect() if r["text"] not in known]
    assert added and got["retrained"]["n_rows"] - got["current"]["n_rows"] == len(added)
    assert got["current"]["n_rows"] == training.side_rows(prepared, "train").count()
    held_out = models.holdout_metrics(spark, sf001).first()
    assert got["current"]["n_test"] == got["retrained"]["n_test"] == held_out["n"]
    assert got["current"]["accuracy"] == pytest.approx(held_out["accuracy"])
    assert got["retrained"]["accuracy"] >= 0.65


def test_archive_scored_by_both_models(spark, sf001):
    live = {r["text"]: r["prediction"] for r in jobs.classify_feed_stream(spark, sf001).collect()}
    run, _ = jobs.run_new_entries(spark, sf001, max_files_per_trigger=1)
    first = reclassify.reclassify_archive(spark, sf001).collect()
    again = reclassify.reclassify_archive(spark, sf001, f"{run}/archive").collect()
    assert {r["text"]: r["old_prediction"] for r in first} == live and len(first) == len(live)
    assert sorted(first) == sorted(again)
    new = training.load_model(retraining.retrained_model(spark, sf001, posts.stop_words_of(spark, sf001)))
    scored = training.predict(new, spark.createDataFrame(first))
    assert scored.where(F.col("prediction") != F.col("new_prediction")).count() == 0


def test_failed_run_leaves_earlier_predictions(spark, tmp_path):
    table = spark.createDataFrame([("a", 1.0)], "text string, old_prediction double")
    root = str(tmp_path / "versions")
    reclassify.write_version(table, root)
    broken = table.withColumn("old_prediction", F.raise_error(F.lit("lost")).cast("double"))
    with pytest.raises(Exception, match="lost"):
        reclassify.write_version(broken, root)
    kept = jobs.latest_version(spark, root, before=2**63)
    assert [tuple(r) for r in spark.read.parquet(kept).collect()] == [("a", 1.0)]
