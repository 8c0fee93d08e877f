"""The live job: follow hashtags, poll their feeds, classify new posts.

Three checkpointed queries, linked by Parquet tables in the shared folder:

1. **land**: the polling source fetches every followed feed URL each period
   and Spark's file sink lands the raw polls (a fetch cannot be replayed,
   so landing it first is what makes the rest recoverable);
2. **new entries**: landed polls are parsed (RSS 2.0 / Atom 1.0), tagged
   with the hashtag that follows the feed, passed through the per-feed
   high-water marks and archived by group of tags and ``batch_id``;
3. **predictions**: archived entries are cleaned, empty texts dropped, seen
   texts suppressed and the rest scored into a table partitioned likewise.

All rows of a tag lie in one group. A folder per tag would mean very many small
files in each micro-batch once many tags are followed.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chirpline.functions.urls import feed_urls
from chirpline.plans import training
from chirpline.plans.posts import labeled_path, stop_words_of
from chirpline.session import run_path
from chirpline.sources import feeds
from chirpline.sources.fetch import POLL_SCHEMA, polls_of_responses, read_feed_stream
from chirpline.sources.tables import read_table
from chirpline.streaming.jobs import (GROUPED_PARTITIONS, PREDICTION_SCHEMA, archive_schema, ensure_folder,
                                      new_entries_batch, start_new_entries, start_predictions, use_rocksdb_state)

DEFAULT_PERIOD_S = 10.0


def followed_feeds(requests: DataFrame, arg_col: str = "tag_arg",
                   prefix_col: str | None = "search_prefix",
                   default_prefix: str = "https://search.example.net/feed?order=recent&q=%23"
                   ) -> DataFrame:
    """``feed_url, tag``: one row per distinct followed feed."""
    urls = feed_urls(requests, arg_col, prefix_col, default_prefix)
    return urls.groupBy("feed_url").agg(F.min("tag").alias("tag"))


def _land_served(spark: SparkSession, data_dir: str, run: str, feeds_wanted: DataFrame | None) -> DataFrame:
    """Land the saved responses of the wanted feeds (default: all) as raw polls; read them as a stream."""
    responses = read_table(spark, data_dir, "served_feeds")
    if feeds_wanted is not None:
        responses = responses.join(feeds_wanted.select("feed_url"), "feed_url", "left_semi")
    polls_of_responses(responses).write.parquet(f"{run}/polls")
    return spark.readStream.schema(POLL_SCHEMA).parquet(f"{run}/polls")


def ingest_batch(archive: str, failures: str, marks_root: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` body that archives the new entries of raw polls.

    Each body is parsed once. Polls that yield no feed are written to ``failures``.
    """
    archive_entries = new_entries_batch("fetched", archive, marks_root)

    def run(polls: DataFrame, batch_id: int) -> None:
        classified = feeds.classify_polls(polls).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            feeds.poll_failures(classified).write.mode("overwrite").parquet(f"{failures}/batch_id={batch_id}")
            # An archive partition per tag and batch; blog feeds belong to no tag.
            archive_entries(feeds.parse_entries(classified).withColumn("tag", F.lit("")), batch_id)
        finally:
            classified.unpersist()

    return run


def ingest_served_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """New entries of all served feeds, in the full nested entry schema, from their archive.

    Raw polls are landed first. Those that fail or don't parse are written apart, with
    their reason, to ``failures`` beside the archive.
    """
    run = run_path(spark, "ingest")
    polls = _land_served(spark, data_dir, run, None)
    batch = ingest_batch(f"{run}/archive", f"{run}/failures", f"{run}/checkpoint/marks")
    (polls.writeStream.foreachBatch(batch).option("checkpointLocation", f"{run}/checkpoint/query")
     .trigger(availableNow=True).start().awaitTermination())
    ensure_folder(spark, f"{run}/archive")
    schema = archive_schema(StructType.fromDDL(feeds.ENTRY_SCHEMA))
    return (spark.read.schema(schema).parquet(f"{run}/archive")
            .drop("fetched_ms", "source", "tag", "batch_id"))


def classify_followed_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job from hashtags to predictions, over the responses that were served.

    Requested tags give the feeds; what these served is landed, parsed, passed through
    the marks and archived, then cleaned, freed of repeats and scored.
    """
    use_rocksdb_state(spark)
    run = run_path(spark, "followed")
    words = stop_words_of(spark, data_dir)
    model = training.load_model(training.saved_model(spark, labeled_path(data_dir), words))
    followed_feeds(read_table(spark, data_dir, "tag_requests")).write.parquet(f"{run}/follows")
    tags = spark.read.parquet(f"{run}/follows")
    polls = _land_served(spark, data_dir, run, tags)
    entries = feeds.parse_entries(feeds.classify_polls(polls)).join(tags, "feed_url")
    start_new_entries(entries, f"{run}/archive", f"{run}/checkpoint-entries").awaitTermination()
    start_predictions(spark, f"{run}/archive", model, words, f"{run}/predictions",
                      f"{run}/checkpoint-predictions", schema=archive_schema(entries.schema)).awaitTermination()
    ensure_folder(spark, f"{run}/predictions")
    return (spark.read.schema(PREDICTION_SCHEMA).parquet(f"{run}/predictions")
            .select("tag", "feed_url", "uri", "title", "text", "prediction"))


def run_batches(query: StreamingQuery, max_batches: int, timeout_s: float = 600.0) -> None:
    """Let a processing-time query run ``max_batches`` micro-batches, then stop it."""
    deadline = time.time() + timeout_s
    try:
        while time.time() < deadline and query.isActive:
            progress = query.lastProgress
            if progress and progress.get("batchId", -1) + 1 >= max_batches:
                break
            time.sleep(0.2)
    finally:
        query.stop()


def start_live(spark: SparkSession, follows: DataFrame, model: PipelineModel,
               stop_words: list[str], root: str, period_s: float = DEFAULT_PERIOD_S,
               max_polls: int = 0, headers: dict | None = None) -> dict[str, StreamingQuery]:
    """Start the three queries under ``root``, a new folder; returns them by name."""
    use_rocksdb_state(spark)
    follows.select("feed_url", "tag").write.parquet(f"{root}/follows")
    tags = spark.read.parquet(f"{root}/follows")
    trigger = {"processingTime": f"{max(1.0, period_s)} seconds"}

    polls = read_feed_stream(tags, f"{root}/feed-shards", period_s=period_s, max_polls=max_polls,
                             headers=headers)
    land = (polls.writeStream.format("parquet").option("path", f"{root}/polls")
            .option("checkpointLocation", f"{root}/checkpoint-land").trigger(**trigger).start())

    ensure_folder(spark, f"{root}/polls")
    landed = spark.readStream.schema(POLL_SCHEMA).parquet(f"{root}/polls")
    entries = feeds.parse_entries(feeds.classify_polls(landed)).join(tags, "feed_url")
    new = start_new_entries(entries, f"{root}/archive", f"{root}/checkpoint-entries",
                            trigger=trigger, partitions=GROUPED_PARTITIONS)

    predictions = start_predictions(spark, f"{root}/archive", model, stop_words,
                                    f"{root}/predictions", f"{root}/checkpoint-predictions",
                                    trigger=trigger, schema=archive_schema(entries.schema, GROUPED_PARTITIONS),
                                    partitions=GROUPED_PARTITIONS)
    return {"land": land, "new_entries": new, "predictions": predictions}


def run_live(spark: SparkSession, follows: DataFrame, model: PipelineModel,
             stop_words: list[str], root: str, period_s: float = DEFAULT_PERIOD_S,
             polls: int = 4) -> DataFrame:
    """Poll ``polls`` times, let every query catch up, stop, and return the predictions."""
    queries = start_live(spark, follows, model, stop_words, root, period_s, max_polls=polls)
    time.sleep(1.0 + period_s * polls)
    for name in ("land", "new_entries", "predictions"):
        queries[name].processAllAvailable()
    for q in queries.values():
        q.stop()
    ensure_folder(spark, f"{root}/predictions")
    schema = archive_schema(PREDICTION_SCHEMA, GROUPED_PARTITIONS)
    return spark.read.schema(schema).parquet(f"{root}/predictions").select(*PREDICTION_SCHEMA.names)
