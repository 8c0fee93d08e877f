"""Per-feed high-water marks: fixture table, brute force, and stream equals batch."""

import json
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chirpline.operators import marks
from chirpline.plans import feeds
from chirpline.streaming import jobs

SCHEMA = ("feed_url string, poll_id bigint, fetched_ms bigint, tag string, uri string, "
          "title string, published_ms bigint, updated_ms bigint")

# poll, feed, uri, published, updated, emitted
CASES = [
    (1, "A", "a1", 100, 100, True), (1, "A", "a2", 90, 90, True), (1, "B", "b1", 50, 50, True),
    (2, "A", "a1", 100, 100, False), (2, "A", "a3", 100, 100, False),
    (2, "A", "a4", 95, 95, False), (2, "A", "a2", 90, 120, True), (2, "B", "b2", 60, 0, True),
    (3, "A", "a5", 200, 130, True), (3, "B", "b2", 60, 0, False), (4, "A", "a5", 200, 130, True),
]


def _fixture(spark):
    rows = [(f, p, 1000 + p, f.lower(), u, u, pub, upd) for p, f, u, pub, upd, _ in CASES]
    return spark.createDataFrame(rows, SCHEMA)


def test_fixture_table(spark):
    got = sorted((r["poll_id"], r["feed_url"], r["uri"])
                 for r in marks.new_entries(_fixture(spark)).collect())
    want = sorted((p, f, u) for p, f, u, _, _, e in CASES if e)
    assert got == want


def simulate(rows, missing_updated="fetched"):
    """The receiver, literally: poll by poll per feed, a mark moved by emitted entries."""
    seen, unique = set(), []
    for r in rows:
        key = json.dumps(r.asDict(recursive=True), sort_keys=True, default=str)
        if key not in seen:
            seen.add(key)
            unique.append(r)
    by_feed = {}
    for r in unique:
        by_feed.setdefault(r["feed_url"], {}).setdefault(r["poll_id"], []).append(r)
    out = []
    for feed, polls in by_feed.items():
        mark = None
        for poll_id in sorted(polls):
            emitted = []
            for r in polls[poll_id]:
                p = r["published_ms"] if r["published_ms"] is not None else r["fetched_ms"]
                default_u = r["fetched_ms"] if missing_updated == "fetched" else p
                u = r["updated_ms"] if r["updated_ms"] is not None else default_u
                if mark is None or max(p, u) > mark:
                    emitted.append((feed, poll_id, r["uri"], r["title"], p, u))
            for e in emitted:
                value = e[4] if e[5] == 0 else e[5]
                mark = value if mark is None else max(mark, value)
            out.extend(emitted)
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("missing_updated", ["fetched", "published"])
def test_batch_equals_sequential_receiver(spark, data_root, folder, missing_updated):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    entries = feeds.entries_of(spark, path)
    want = simulate(entries.collect(), missing_updated)
    got = marks.new_entries(entries, missing_updated).select(
        "feed_url", "poll_id", "uri", "title", "published_ms", "updated_ms").collect()
    assert sorted(map(tuple, got), key=repr) == want


def test_stream_with_restart_equals_batch(spark, sf001):
    entries = feeds.entries_of(spark, sf001)
    src = tempfile.mkdtemp(prefix="entries-")
    # Every row of one poll lands in the same file; files follow poll order.
    parts = entries.select("poll_id").distinct().withColumn(
        "part", F.ntile(4).over(Window.orderBy("poll_id")))
    ranked = entries.join(parts, "poll_id").select(*entries.columns, "part")
    for part in range(1, 5):
        (ranked.where(F.col("part") == part).drop("part").coalesce(1)
         .write.parquet(os.path.join(src, f"stage{part}")))
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="run-")
    archive, checkpoint = f"{work}/archive", f"{work}/checkpoint"

    def land(part):
        folder = os.path.join(src, f"stage{part}")
        name = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        os.link(os.path.join(folder, name), os.path.join(landing, f"{part:03d}.parquet"))

    schema = entries.schema
    for stop_after in (2, 4):
        while len(os.listdir(landing)) < stop_after:
            land(len(os.listdir(landing)) + 1)
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .parquet(landing))
        jobs.start_new_entries(stream, archive, checkpoint).awaitTermination()

    got = spark.read.parquet(archive)
    assert got.select("batch_id").distinct().count() == 4
    cols = list(feeds.NEW_ENTRY_COLUMNS)
    want = marks.new_entries(entries).select(*cols)
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)


def test_text_dedup_across_restart(spark):
    schema = "feed_url string, poll_id bigint, uri string, title string"
    src = tempfile.mkdtemp(prefix="titles-")
    work = tempfile.mkdtemp(prefix="run-")
    batches = [["good day", "Good day!", "the"], ["GOOD day", "bad day"]]
    out = None
    for i, titles in enumerate(batches):
        rows = [("f", i, f"u{i}{j}", t) for j, t in enumerate(titles)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/b{i}")
        stream = spark.readStream.schema(schema).parquet(f"{src}/b*")
        texts = jobs.dedup_texts(feeds.title_text(stream, ["the"], ("uri",)))
        (texts.writeStream.format("parquet").option("path", f"{work}/sink")
         .option("checkpointLocation", f"{work}/cp").trigger(availableNow=True)
         .start().awaitTermination())
        out = spark.read.parquet(f"{work}/sink")
    assert sorted(r["text"] for r in out.collect()) == ["bad day", "good day"]


def test_two_query_pipeline_restart(spark, sf001):
    """Archive and predictions after a stop and restart equal one uninterrupted run."""
    from chirpline.plans import posts, training

    entries = feeds.entries_of(spark, sf001)
    words = posts.stop_words_of(spark, sf001)
    model = training.load_model(training.saved_model(spark, posts.labeled_path(sf001), words))
    src = tempfile.mkdtemp(prefix="entries-")
    parts = entries.select("poll_id").distinct().withColumn(
        "part", F.ntile(2).over(Window.orderBy("poll_id")))
    staged = entries.join(parts, "poll_id").select(*entries.columns, "part")
    for part in (1, 2):
        staged.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(
            os.path.join(src, f"stage{part}"))
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="run-")
    archive = f"{work}/archive"
    schema = jobs.archive_schema(entries.schema)
    for part in (1, 2):
        folder = os.path.join(src, f"stage{part}")
        name = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        os.link(os.path.join(folder, name), os.path.join(landing, f"{part:03d}.parquet"))
        stream = spark.readStream.schema(entries.schema).parquet(landing)
        jobs.start_new_entries(stream, archive, f"{work}/cp-entries").awaitTermination()
        jobs.start_predictions(spark, archive, model, words, f"{work}/predictions",
                               f"{work}/cp-predictions", schema=schema).awaitTermination()
    got = spark.read.schema(jobs.PREDICTION_SCHEMA).parquet(f"{work}/predictions")
    texts = [r["text"] for r in got.collect()]
    assert len(texts) == len(set(texts))
    new = feeds.title_text(marks.new_entries(entries), words, ("uri",))
    assert set(texts) == {r[0] for r in new.select("text").distinct().collect()}


def test_dedup_within_forgets_each_text_by_its_own_time(spark):
    day = 86_400_000
    schema = "feed_url string, poll_id bigint, uri string, title string, published_ms bigint, fetched_ms bigint"
    src, work = tempfile.mkdtemp(prefix="titles-"), tempfile.mkdtemp(prefix="run-")
    # Title, published and fetched day, one micro-batch per list. Day 2 is no border between windows.
    batches = [[("good day", 0, 0), ("good day", 0, 0.5), ("near midnight", 1, 1.999)],
               [("near midnight", 2, 2.001), ("good day", 1, 1.5)], [("late news", 10, 10)],
               [("good day", 10, 10), ("late news", 10, 10.1), ("old but new here", 1, 10.2)]]
    for i, rows in enumerate(batches):
        data = [("f", i, f"u{i}{j}", t, int(p * day), int(f * day)) for j, (t, p, f) in enumerate(rows)]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{src}/b{i}")
        stream = spark.readStream.schema(schema).parquet(f"{src}/b*").withColumn(
            "event_time", F.timestamp_millis("fetched_ms"))
        texts = jobs.dedup_texts_within(feeds.title_text(stream, ["the"], ("uri", "event_time")), within="2 days")
        (texts.writeStream.format("parquet").option("path", f"{work}/sink")
         .option("checkpointLocation", f"{work}/cp").trigger(availableNow=True).start().awaitTermination())
    found = sorted((r["text"], int(r["event_time"].timestamp() * 1000 // day))
                   for r in spark.read.parquet(f"{work}/sink").collect())
    assert found == [("good day", 0), ("good day", 10), ("late news", 10), ("near midnight", 1),
                     ("old but new here", 10)]


def test_predictions_are_few_files_and_replays_write_nothing_twice(spark):
    work = tempfile.mkdtemp(prefix="run-")
    rows = spark.range(4000).select(F.concat(F.lit("t"), F.col("id") % 7).alias("tag"), F.col("id").alias("uri"))
    for _ in range(2):
        jobs.write_partitions(rows.repartition(16), 3, f"{work}/out")
    written = spark.read.parquet(f"{work}/out")
    assert written.count() == 4000 and {r[0] for r in written.select("batch_id").distinct().collect()} == {3}
    assert written.select(F.input_file_name()).distinct().count() == 7


def test_a_stream_with_state_writes_one_file_per_tag(spark):
    work = tempfile.mkdtemp(prefix="run-")
    rows = spark.range(4000).select(F.concat(F.lit("t"), F.col("id") % 7).alias("tag"),
                                    F.concat(F.lit("text "), F.col("id")).alias("text"))
    rows.write.parquet(f"{work}/texts")
    distinct = spark.readStream.schema(rows.schema).parquet(f"{work}/texts").dropDuplicates(["text"])
    (distinct.writeStream.foreachBatch(lambda batch, n: jobs.write_partitions(batch, n, f"{work}/out"))
     .option("checkpointLocation", f"{work}/cp").trigger(availableNow=True).start().awaitTermination())
    written = spark.read.parquet(f"{work}/out")
    assert written.count() == 4000
    assert written.select(F.input_file_name()).distinct().count() == 7


def test_a_micro_batch_is_computed_once(spark):
    work, calls = tempfile.mkdtemp(prefix="run-"), spark.sparkContext.accumulator(0)
    schema = ("feed_url string, poll_id bigint, fetched_ms bigint, tag string, title string, "
              "published_ms bigint, updated_ms bigint")

    def counted(batches):
        for batch in batches:
            calls.add(batch.num_rows)
            yield batch

    rows = [("f", i // 10, 500 + i, "rain", f"text {i}", 500 + i, 500 + i) for i in range(300)]
    entries = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    jobs.new_entries_batch("fetched", f"{work}/archive", f"{work}/marks")(entries, 0)
    assert spark.read.parquet(f"{work}/archive").count() == 300 and calls.value == 300


def test_rows_that_differ_in_a_null_date_are_not_copies(spark):
    row = ("f", 1, 500, "t", "u", "title")
    frame = spark.createDataFrame([(*row, None, 500), (*row, 500, 500), (*row, 500, 500)],
                                  "feed_url string, poll_id bigint, fetched_ms bigint, tag string, uri string, "
                                  "title string, published_ms bigint, updated_ms bigint")
    found = marks.new_entries(frame)
    assert found.count() == 2 and {r["published_ms"] for r in found.collect()} == {500}


def test_hot_tag_and_text_spread_over_tasks(spark):
    """One tag on all rows and one text on a third of them."""
    work = tempfile.mkdtemp(prefix="run-")
    rows = [("f", i // 10, 500 + i, "rain", f"u{i}", "same text" if i % 3 == 0 else f"text {i}",
             500 + i, 500 + i) for i in range(6000)]
    schema = ("feed_url string, poll_id bigint, fetched_ms bigint, tag string, uri string, title string, "
              "published_ms bigint, updated_ms bigint")
    entries = spark.createDataFrame(rows, schema)
    # Settings at which these few rows count as a large partition from many tasks.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.new_entries_batch("fetched", f"{work}/archive", f"{work}/marks")(entries, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = spark.read.parquet(f"{work}/archive").select(F.input_file_name()).distinct().count()
    assert files > 4

    entries.write.parquet(f"{work}/titles")
    stream = spark.readStream.schema(schema).parquet(f"{work}/titles").select("uri", F.col("title").alias("text"))
    query = (jobs.dedup_texts(stream).writeStream.format("parquet").option("path", f"{work}/sink")
             .option("checkpointLocation", f"{work}/cp").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{work}/sink").where("text = 'same text'").count() == 1
    # Of the 2,000 copies at most one per group goes on to the task that keeps the text.
    kept = sorted(op["numRowsTotal"] for op in query.recentProgress[0]["stateOperators"])
    assert kept[0] == 4001 and kept[0] < kept[1] <= 4000 + jobs.TEXT_GROUPS
