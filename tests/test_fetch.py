"""Feed fetching, the polling stream, and replay of a new-entries micro-batch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chirpline.sources import fetch
from chirpline.streaming import jobs
from chirpline.streaming.live import run_batches


def _served(tmp, bodies):
    urls = []
    for i, body in enumerate(bodies):
        path = os.path.join(tmp, f"feed{i}.xml")
        if body is not None:
            with open(path, "wb") as fh:
                fh.write(body)
        urls.append("file://" + path)
    return urls


def test_fetch_lands_body_or_error(spark):
    tmp = tempfile.mkdtemp(prefix="feeds-")
    # Made-up bodies: one UTF-8 feed, one Latin-1 body, one missing file.
    urls = _served(tmp, ["<rss version=\"2.0\"><channel><title>café</title></channel></rss>"
                         .encode("utf-8"), "caf\xe9".encode("latin-1"), None])
    df = spark.createDataFrame([(u,) for u in urls], "feed_url string")
    rows = {r["feed_url"]: r for r in fetch.fetch_feeds(df, tasks=2).collect()}
    ok, latin, missing = (rows[u] for u in urls)
    assert "café" in ok["body"] and ok["error"] is None
    assert latin["body"] == "café"
    assert missing["body"] is None and missing["error"]
    assert len({r["poll_id"] for r in rows.values()}) == 3


@pytest.mark.parametrize("raw, charset, text", [
    ("<a>é</a>".encode("utf-16"), None, "<a>é</a>"),
    ("<?xml version='1.0'?><a>é</a>".encode("utf-16-le"), "utf-8", "<?xml version='1.0'?><a>é</a>"),
    ("\ufeff<a>é</a>".encode(), "latin-1", "<a>é</a>"),
    ("<?xml version='1.0' encoding='cp1251'?><a>Привет</a>".encode("cp1251"), "latin-1",
     "<?xml version='1.0' encoding='cp1251'?><a>Привет</a>"),
    ("<?xml version='1.0' encoding='latin-1'?><a>é</a>".encode(), "latin-1",
     "<?xml version='1.0' encoding='latin-1'?><a>é</a>"),
    ("Привет".encode("koi8-r"), "koi8-r", "Привет"),
    ("é".encode("latin-1"), "no-such-charset", "é"),
])
def test_bodies_are_read_by_their_own_encoding(raw, charset, text):
    assert fetch.decode_body(raw, charset) == text


def test_urls_are_fetched_by_many_tasks(spark):
    urls = spark.createDataFrame([(f"file:///no/such/feed{i}",) for i in range(4000)], "feed_url string")
    polls = fetch.fetch_feeds(urls).withColumn("task", F.spark_partition_id())
    rows = polls.groupBy("task").count().collect()
    assert len(rows) == 2 * spark.sparkContext.defaultParallelism
    assert max(r["count"] for r in rows) < 1000


def test_poll_stream_sends_headers(monkeypatch):
    sent = []
    monkeypatch.setattr(fetch, "_shard_urls", lambda path, shard: ["u"])
    monkeypatch.setattr(fetch, "fetch_one", lambda url, headers, *_: sent.append(headers))
    reader = fetch.FeedPollReader({"urls_path": "x", "shards": "1", "headers": '{"Cookie": "made-up"}'})
    list(reader.read(reader.partitions({"polls": 0}, {"polls": 1})[0]))
    assert sent == [fetch.DEFAULT_HEADERS | {"Cookie": "made-up"}]


def test_poll_stream_repeats_every_period(spark):
    tmp = tempfile.mkdtemp(prefix="feeds-")
    urls = _served(tmp, [b"<rss version=\"2.0\"><channel/></rss>"] * 3)
    table = spark.createDataFrame([(u,) for u in urls], "feed_url string")
    stream = fetch.read_feed_stream(table, os.path.join("file:" + tmp, "shards"), period_s=1.0, max_polls=2)
    sink, checkpoint = os.path.join(tmp, "sink"), os.path.join(tmp, "cp")
    fetch.run_poll_stream(stream, sink, checkpoint, 1.0, 2)
    landed = spark.read.parquet(sink).collect()
    assert len(landed) == 6
    assert {r["feed_url"] for r in landed} == set(urls)
    assert all(r["error"] is None for r in landed)


def test_replayed_batch_does_not_duplicate(spark, sf001):
    from chirpline.plans import feeds

    entries = feeds.entries_of(spark, sf001)
    work = tempfile.mkdtemp(prefix="run-")
    body = jobs.new_entries_batch("fetched", f"{work}/archive", f"{work}/marks")
    body(entries, 0)
    first = spark.read.parquet(f"{work}/archive").count()
    body(entries, 0)
    assert spark.read.parquet(f"{work}/archive").count() == first


def test_run_batches_stops_a_query(spark):
    tmp = tempfile.mkdtemp(prefix="rate-")
    query = (spark.readStream.format("rate").option("rowsPerSecond", 5).load()
             .writeStream.format("noop").option("checkpointLocation", tmp)
             .trigger(processingTime="1 second").start())
    run_batches(query, 2, timeout_s=60)
    assert not query.isActive


def test_fetches_wait_until_earlier_bodies_are_taken():
    asked = []

    def urls():
        for i in range(200):
            asked.append(i)
            yield f"file:///no-such-folder/{i}.xml"

    polls = fetch.fetch_all(urls(), {}, 1000, 1000)
    assert next(polls)[0].endswith("/0.xml") and len(asked) <= fetch.FETCHES_AT_ONCE + 1
    assert [p[0].rsplit("/", 1)[1] for p in polls] == [f"{i}.xml" for i in range(1, 200)]
