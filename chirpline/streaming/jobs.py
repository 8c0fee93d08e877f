"""Live feed classification as Structured Streaming queries.

The whole job is two checkpointed queries linked by a Parquet archive:

1. **new entries** (:func:`start_new_entries`): delivered entries are read as
   a stream; each micro-batch applies the per-feed high-water marks and
   writes the emitted entries to an archive partitioned by ``tag`` and
   ``batch_id``.  The marks live in a table inside the query's checkpoint
   folder, one version per micro-batch.  A batch reads the newest version
   before its own id and overwrites its own archive partitions and its own
   marks version, so replaying a batch after a failure changes nothing and
   a new checkpoint folder starts from empty marks.  Inside a batch the
   marks are computed with the batch operator, which spreads a hot feed
   over many tasks.
2. **predictions** (:func:`start_predictions`): the archive is read as a
   stream, titles are cleaned, empty texts dropped, texts already seen are
   suppressed by Spark's state store, and the model, loaded once, scores the rest
   into a Parquet sink partitioned by ``tag`` and ``batch_id``.

The ``*_stream`` job functions run the queries until the input available
now is consumed and return what the sinks hold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from chirpline.operators import marks as M
from chirpline.plans import training
from chirpline.plans.feeds import NEW_ENTRY_COLUMNS, title_text
from chirpline.plans.posts import labeled_path, stop_words_of
from chirpline.session import run_path, settings
from chirpline.sources.tables import table_path

ARCHIVE_PARTITIONS = ("tag", "batch_id")
# For jobs that follow very many tags: each tag lies in one of a fixed number of groups, so
# the files of a micro-batch don't grow in number with the tags.
GROUPED_PARTITIONS = ("tag_group", "batch_id")
TAG_GROUPS = 64
# A stream with state runs without adaptive execution, and so would ignore the hint that
# brings the rows of a tag together. The work is a file per tag, however few its bytes, so
# small partitions aren't joined.
PARTITION_WRITE_SETTINGS = {"spark.sql.adaptive.enabled": "true",
                            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Sink columns of the predictions query; tag and batch_id are its partitions.
PREDICTION_SCHEMA = StructType([
    StructField("feed_url", StringType()), StructField("uri", StringType()),
    StructField("title", StringType()), StructField("text", StringType()),
    StructField("prediction", DoubleType()), StructField("tag", StringType()),
    StructField("batch_id", LongType())])


def archive_schema(entry_schema: StructType, partitions: tuple[str, str] = ARCHIVE_PARTITIONS) -> StructType:
    """The archive's schema: entry columns, then the partition columns.

    Reading with it keeps ``tag`` a string (partition type inference would
    turn a tag such as ``2024`` into a number).
    """
    types = {"tag": StringType(), "tag_group": LongType(), "batch_id": LongType()}
    return StructType([f for f in entry_schema.fields if f.name not in partitions]
                      + [StructField(name, types[name]) for name in partitions])


# ---------------------------------------------------------------- sources


def entry_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Delivered entries under ``path`` read as a stream (schema from the data).

    ``path`` is a folder of Parquet files, or one Parquet file, which is then
    streamed from its folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    p, fs = _fs(spark, path)
    if fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path + "/_SUCCESS")
    return bool(fs.exists(p))


def latest_version(spark: SparkSession, root: str, before: int) -> str | None:
    """Newest committed marks version below ``before``.

    Micro-batch ids are consecutive, so the previous batch's version is
    looked up directly; the folder is listed only when it is missing.
    """
    if before > 0 and _committed(spark, f"{root}/v={before - 1}"):
        return f"{root}/v={before - 1}"
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("v="):
            continue
        version = int(name[2:])
        done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            status.getPath(), "_SUCCESS"))
        if version < before and done and (best is None or version > best):
            best = version
    return None if best is None else f"{root}/v={best}"


# ---------------------------------------------------------------- query 1


def write_partitions(rows: DataFrame, batch_id: int, path: str,
                     partitions: tuple[str, str] = ARCHIVE_PARTITIONS) -> None:
    """Write a micro-batch to its own partitions of ``path``; a replay overwrites them.

    There are few files per tag or group of tags, whatever the number of tasks, while a
    hot one is split over as many tasks as its size needs.
    """
    if "tag_group" in partitions:
        rows = rows.withColumn("tag_group", F.pmod(F.xxhash64("tag"), F.lit(TAG_GROUPS)))
    with settings(rows.sparkSession, PARTITION_WRITE_SETTINGS):
        # Files go to a staging folder first. With version 2 the tasks move them there, not the driver alone.
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint("rebalance", *partitions)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .partitionBy(*partitions).parquet(path))


def new_entries_batch(missing_updated: str, archive: str, marks_root: str,
                      partitions: tuple[str, str] = ARCHIVE_PARTITIONS) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` body of the new-entries query.

    Only the previous version of the marks is ever read (a replay re-runs
    the last batch only), so after writing version ``n`` the version
    ``n - 2`` is removed when this run wrote it.
    """
    written: set[int] = set()

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior_path = latest_version(spark, marks_root, batch_id)
        prior = spark.read.parquet(prior_path) if prior_path else None
        # Marks, filter and archive each read the batch; a lost part of it is computed again.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_partitions(M.new_entries(batch, missing_updated, prior), batch_id, archive, partitions)
            times = M.entry_times(batch.select(*M.MARK_COLUMNS), missing_updated)
            M.advance_marks(times, prior).write.mode("overwrite").parquet(f"{marks_root}/v={batch_id}")
        finally:
            batch.unpersist()
        written.add(batch_id)
        if batch_id - 2 in written:
            p, fs = _fs(spark, f"{marks_root}/v={batch_id - 2}")
            fs.delete(p, True)
            written.discard(batch_id - 2)

    return run


def start_new_entries(entries: DataFrame, archive: str, checkpoint: str,
                      missing_updated: str = "fetched", trigger: dict | None = None,
                      partitions: tuple[str, str] = ARCHIVE_PARTITIONS) -> StreamingQuery:
    """Start query 1: new entries into the archive, marks kept under ``checkpoint``."""
    writer = (entries.writeStream
              .foreachBatch(new_entries_batch(missing_updated, archive, f"{checkpoint}/marks", partitions))
              .option("checkpointLocation", f"{checkpoint}/query"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------- query 2


# Groups of rows that each keep one copy of a text before all copies meet.
TEXT_GROUPS = 64
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed).

    The set of seen texts grows with the stream; the default in-memory
    store would hold all of it on the executor heap.  Applies to queries
    started afterwards with a new checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _with_groups(texts: DataFrame) -> DataFrame:
    others = [c for c in texts.columns if c != "text"]
    return texts.withColumn("_group", F.pmod(F.xxhash64(*others), F.lit(TEXT_GROUPS)))


def dedup_texts(texts: DataFrame) -> DataFrame:
    """Suppress texts already seen in the stream.

    Copies of a hot text are first dropped within groups of rows, so that only one
    row per group goes to the task that knows the text.
    """
    return (_with_groups(texts).dropDuplicates(["text", "_group"])
            .drop("_group").dropDuplicates(["text"]))


def dedup_texts_within(texts: DataFrame, within: str, event_time: str = "event_time") -> DataFrame:
    """Suppress texts already seen less than ``within`` before, by ``event_time``.

    Each text is forgotten by its own time, so the state stays bounded and a text that
    returns much later comes again. ``event_time`` should be the time at which rows
    arrive, such as the fetch time: a row more than ``within`` behind the newest one is
    dropped. Copies of a hot text are dropped in groups first, as in :func:`dedup_texts`.
    """
    return (_with_groups(texts.withWatermark(event_time, within))
            .dropDuplicatesWithinWatermark(["text", "_group"]).drop("_group")
            .dropDuplicatesWithinWatermark(["text"]))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if missing, so a stream can start before data lands there."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def start_predictions(spark: SparkSession, archive: str, model: PipelineModel,
                      stop_words: list[str], sink: str, checkpoint: str,
                      trigger: dict | None = None, schema=None,
                      partitions: tuple[str, str] = ARCHIVE_PARTITIONS) -> StreamingQuery:
    """Start query 2: archive -> clean -> drop empty -> dedup texts -> score -> sink.

    ``schema`` is the archive's; it is read from the archive when omitted.
    """
    if schema is None:
        schema = spark.read.parquet(archive).schema
    ensure_folder(spark, archive)
    archived = spark.readStream.schema(schema).parquet(archive)
    texts = title_text(archived, stop_words, ("tag", "feed_url", "uri", "title"))
    scored = training.predict(model, dedup_texts(texts))
    rows = scored.select("tag", "feed_url", "uri", "title", "text", "prediction")
    return (rows.writeStream.foreachBatch(lambda batch, batch_id: write_partitions(batch, batch_id, sink, partitions))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


# ---------------------------------------------------------------- jobs


def run_new_entries(spark: SparkSession, data_dir: str, missing_updated: str = "fetched",
                     max_files_per_trigger: int | None = None) -> tuple[str, DataFrame]:
    """Run the new-entries query over the available input; return its run folder and archive."""
    run = run_path(spark, "new_entries")
    archive = f"{run}/archive"
    entries = entry_stream(spark, table_path(data_dir, "feed_entries"), max_files_per_trigger)
    query = start_new_entries(entries, archive, f"{run}/checkpoint", missing_updated)
    query.awaitTermination()
    ensure_folder(spark, archive)
    return run, spark.read.schema(archive_schema(entries.schema)).parquet(archive)


def new_entries_stream(spark: SparkSession, data_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """New entries computed by the streaming query, read back from its archive."""
    _, archived = run_new_entries(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    return archived.select(*NEW_ENTRY_COLUMNS)


def archive_new_entries(spark: SparkSession, data_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The archive's content: emitted entries by tag and micro-batch."""
    _, archived = run_new_entries(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    return archived.select("tag", "batch_id", *[c for c in NEW_ENTRY_COLUMNS if c != "tag"])


def dedup_text_stream(spark: SparkSession, data_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """First occurrence of every cleaned title across the stream (checkpointed state)."""
    use_rocksdb_state(spark)
    run = run_path(spark, "dedup_text")
    words = stop_words_of(spark, data_dir)
    entries = entry_stream(spark, table_path(data_dir, "feed_entries"), max_files_per_trigger)
    texts = dedup_texts(title_text(entries, words, ("feed_url", "poll_id", "uri", "title")))
    query = (texts.writeStream.format("parquet").option("path", f"{run}/sink")
             .option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{run}/sink").select("text", "feed_url", "poll_id", "uri", "title")


def dedup_text_within_window(spark: SparkSession, data_dir: str, within: str = "4 days",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned titles, without those seen less than ``within`` before by fetch time.

    The state is bounded, since each text is forgotten ``within`` after it was kept. One
    never seen before comes however long ago it was published.
    """
    use_rocksdb_state(spark)
    run = run_path(spark, "dedup_window")
    words = stop_words_of(spark, data_dir)
    entries = entry_stream(spark, table_path(data_dir, "feed_entries"),
                           max_files_per_trigger).withColumn(
        "event_time", F.timestamp_millis("fetched_ms"))
    texts = title_text(entries, words, ("feed_url", "poll_id", "uri", "title", "event_time"))
    query = (dedup_texts_within(texts, within).writeStream.format("parquet")
             .option("path", f"{run}/sink").option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{run}/sink").select("text", "feed_url", "poll_id", "uri", "title", "event_time")


def score_stream(spark: SparkSession, data_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Score first-seen cleaned titles of the stream with the saved model, loaded once."""
    use_rocksdb_state(spark)
    run = run_path(spark, "score")
    words = stop_words_of(spark, data_dir)
    model = training.load_model(training.saved_model(spark, labeled_path(data_dir), words))
    entries = entry_stream(spark, table_path(data_dir, "feed_entries"), max_files_per_trigger)
    texts = dedup_texts(title_text(entries, words, ("uri",)))
    query = (training.predict(model, texts).select("text", "uri", "prediction")
             .writeStream.format("parquet").option("path", f"{run}/sink")
             .option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{run}/sink")


def classify_feed_stream(spark: SparkSession, data_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole live job: new entries, archive, clean, drop empty, dedup, score."""
    words = stop_words_of(spark, data_dir)
    model = training.load_model(training.saved_model(spark, labeled_path(data_dir), words))
    use_rocksdb_state(spark)
    run, archived = run_new_entries(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    archive = f"{run}/archive"
    sink = f"{run}/predictions"
    query = start_predictions(spark, archive, model, words, sink, f"{run}/checkpoint-predictions",
                              schema=archived.schema)
    query.awaitTermination()
    ensure_folder(spark, sink)
    return (spark.read.schema(PREDICTION_SCHEMA).parquet(sink)
            .select("tag", "feed_url", "uri", "title", "text", "prediction"))


def sentiment_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per followed tag: new distinct posts, those called positive, and their share."""
    rows = classify_feed_stream(spark, data_dir)
    return (rows.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.sum((F.col("prediction") == 1.0).cast("long")).alias("n_positive"))
            .withColumn("share_positive", F.col("n_positive") / F.col("n_posts")))
