"""Fetching feeds: one job over a URL table, or a stream that polls forever.

Fetching is network I/O, the one place Python runs per URL: URLs are spread
over tasks by hash and each task fetches its share, so one slow or failing
host never holds up the rest and a failure only fills that URL's ``error``.

Landed polls have the columns ``feed_url, poll_id, fetched_ms, body,
error``; ``poll_id`` grows with fetch time (milliseconds in the high bits,
a hash of the URL in the low ones).
"""

from __future__ import annotations

import codecs
import json
import re
import sys
import time
import urllib.request
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StringType

from chirpline.session import ship_package

POLL_SCHEMA = "feed_url string, poll_id bigint, fetched_ms bigint, body string, error string"
DEFAULT_HEADERS = {"User-Agent": "chirpline feed reader", "Accept": "application/rss+xml, "
                   "application/atom+xml, application/xml, text/xml"}
BYTE_ORDER_MARKS = ((codecs.BOM_UTF8, "utf-8"), (codecs.BOM_UTF16_LE, "utf-16-le"),
                    (codecs.BOM_UTF16_BE, "utf-16-be"))
DECLARED_ENCODING = re.compile(rb"\s*<\?xml[^>]*\bencoding\s*=\s*[\"']([\w.:-]+)")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
FETCHES_AT_ONCE = 16  # a task mostly waits, so it fetches several URLs at a time


def poll_id(url: str, fetched_ms: int) -> int:
    return (fetched_ms << 20) | (zlib.crc32(url.encode("utf-8")) & 0xFFFFF)


def decode_body(raw: bytes, charset: str | None) -> str:
    """The text of a response, by the encoding that its bytes show.

    A byte-order mark decides, then the zero bytes of unmarked UTF-16. Other bytes that
    are valid UTF-8 are that, whatever is declared. Else the XML declaration counts,
    then the ``charset`` of the Content-Type header, then Latin-1.
    """
    for mark, name in BYTE_ORDER_MARKS:
        if raw.startswith(mark):
            return raw[len(mark):].decode(name, errors="replace")
    if raw[:4] in (b"<\0?\0", b"\0<\0?"):
        return raw.decode("utf-16-le" if raw[0] else "utf-16-be", errors="replace")
    declared = DECLARED_ENCODING.match(raw[:200])
    for name in ("utf-8", declared and declared[1].decode("ascii"), charset):
        try:
            if name:
                return raw.decode(name)
        except (UnicodeDecodeError, LookupError):
            pass
    return raw.decode("latin-1")


def fetch_one(url: str, headers: dict, connect_ms: int, read_ms: int) -> tuple:
    """One poll of one URL; never raises."""
    fetched_ms = int(time.time() * 1000)
    try:
        request = urllib.request.Request(url, headers=headers)
        with urllib.request.urlopen(request, timeout=connect_ms / 1000.0) as response:
            sock = getattr(getattr(getattr(response, "fp", None), "raw", None), "_sock", None)
            if sock is not None:
                sock.settimeout(read_ms / 1000.0)
            raw = response.read()
            charset = response.headers.get_content_charset() if response.headers else None
        return url, poll_id(url, fetched_ms), fetched_ms, decode_body(raw, charset), None
    except Exception as exc:
        message = f"{type(exc).__name__}: {exc}"
        return url, poll_id(url, fetched_ms), fetched_ms, None, message


def polls_of_responses(responses: DataFrame, wait_ms: int = 1000) -> DataFrame:
    """Responses that a crawler saved, as landed polls.

    ``responses`` has ``feed_url, response_id, served_ms, status, wait_ms, content_type,
    body`` (bytes). As when fetching, no response, an error status or a wait of more than
    ``wait_ms`` gives an error and no body, and a body is read by its own encoding.
    """
    @F.pandas_udf(StringType())
    def decoded(bodies: pd.Series, content_types: pd.Series) -> pd.Series:
        named = (CHARSET.search(kind or "") for kind in content_types)
        return pd.Series([None if raw is None else decode_body(bytes(raw), charset and charset[1])
                          for raw, charset in zip(bodies, named)], dtype=object)

    ship_package(responses.sparkSession)
    error = (F.when(F.col("status").isNull(), "no response")
             .when(F.col("wait_ms") > wait_ms, "timed out")
             .when(F.col("status") >= 400, F.concat(F.lit("HTTP status "), F.col("status"))))
    return (responses.withColumn("error", error)
            .withColumn("body", decoded(F.when(F.col("error").isNull(), F.col("body")), "content_type"))
            .select("feed_url", F.col("response_id").alias("poll_id"), F.col("served_ms").alias("fetched_ms"),
                    "body", "error"))


def fetch_all(urls: Iterable[str], headers: dict, connect_ms: int, read_ms: int) -> Iterator[tuple]:
    """One poll of each URL, several at a time, in the order given.

    A fetch starts only when an earlier one is taken, so few bodies are held at a time.
    """
    with ThreadPoolExecutor(FETCHES_AT_ONCE) as pool:
        begun: deque = deque()
        for url in urls:
            if len(begun) == FETCHES_AT_ONCE:
                yield begun.popleft().result()
            begun.append(pool.submit(fetch_one, url, headers, connect_ms, read_ms))
        while begun:
            yield begun.popleft().result()


def fetch_feeds(urls: DataFrame, url_col: str = "feed_url", headers: dict | None = None,
                connect_ms: int = 1000, read_ms: int = 1000, tasks: int | None = None
                ) -> DataFrame:
    """Fetch every URL once; one landed poll per URL.

    URLs are dealt to ``tasks`` tasks, by default two per core of the cluster. The
    number is set outright, since Spark would join the few bytes of a URL table into
    one task.
    """
    spark = urls.sparkSession
    ship_package(spark)
    tasks = tasks or 2 * spark.sparkContext.defaultParallelism
    hdrs = dict(DEFAULT_HEADERS, **(headers or {}))
    dealt = (urls.select(urls[url_col].alias("feed_url")).where("feed_url IS NOT NULL")
             .repartition(tasks, "feed_url"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = fetch_all(batch["feed_url"], hdrs, connect_ms, read_ms)
            yield pd.DataFrame(list(rows), columns=["feed_url", "poll_id", "fetched_ms", "body",
                                              "error"])

    return dealt.mapInPandas(fetch, POLL_SCHEMA)


class _PollShard(InputPartition):
    def __init__(self, poll: int, shard: int):
        self.poll = poll
        self.shard = shard


def write_shards(urls: DataFrame, path: str, shards: int) -> None:
    """Write the distinct ``feed_url`` of ``urls`` as one folder ``shard=<n>`` per shard."""
    (urls.select("feed_url").where("feed_url IS NOT NULL").distinct()
     .withColumn("shard", F.pmod(F.xxhash64("feed_url"), F.lit(shards)))
     .repartition(shards, "shard").write.partitionBy("shard").parquet(path))


def _shard_urls(path: str, shard: int) -> list[str]:
    """The URLs of one shard; none if it has no folder."""
    import pyarrow.parquet as pq
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    files, folder = fs.FileSystem.from_uri(f"{path}/shard={shard}")
    if files.get_file_info(folder).type != fs.FileType.Directory:
        return []
    return pq.read_table(folder, filesystem=files, columns=["feed_url"], partitioning=None).column(0).to_pylist()


class FeedPollReader(DataSourceStreamReader):
    """Offsets count polls: poll ``n`` is due ``first + n * period`` after the start.

    Each poll has a task per shard, which reads its own URLs on the executor, so the
    URL list never passes through the driver.
    """

    def __init__(self, options: dict):
        self.urls_path = options["urls_path"]
        self.period = max(1.0, float(options.get("period_s", "60")))
        self.first = float(options.get("first_poll_s", "1"))
        self.shards = max(1, int(options["shards"]))
        self.headers = json.loads(options.get("headers", "{}"))
        self.connect_ms = int(options.get("connect_ms", "1000"))
        self.read_ms = int(options.get("read_ms", "1000"))
        self.max_polls = int(options.get("max_polls", "0"))
        self.started = time.time()

    def initialOffset(self) -> dict:
        return {"polls": 0}

    def latestOffset(self) -> dict:
        elapsed = time.time() - self.started - self.first
        due = 0 if elapsed < 0 else int(elapsed // self.period) + 1
        if self.max_polls:
            due = min(due, self.max_polls)
        return {"polls": due}

    def partitions(self, start: dict, end: dict):
        return [_PollShard(poll, s) for poll in range(start["polls"], end["polls"])
                for s in range(self.shards)]

    def read(self, partition: _PollShard):
        yield from fetch_all(_shard_urls(self.urls_path, partition.shard), DEFAULT_HEADERS | self.headers,
                             self.connect_ms, self.read_ms)

    def commit(self, end: dict) -> None:
        return None


class FeedPollSource(DataSource):
    """``spark.readStream.format("feed_polls")``: poll a table of feed URLs forever.

    Options: ``urls_path`` (folder on shared storage, see :func:`write_shards`) and its
    number of ``shards``, ``period_s`` (default 60, floor 1), ``first_poll_s`` (default
    1), ``headers`` (JSON, added to the default ones), ``connect_ms``, ``read_ms``, and
    ``max_polls`` to stop offering new polls after that many.
    """

    @classmethod
    def name(cls) -> str:
        return "feed_polls"

    def schema(self) -> str:
        return POLL_SCHEMA

    def streamReader(self, schema):
        return FeedPollReader(self.options)


def read_feed_stream(urls: DataFrame, shards_path: str, period_s: float = 60.0,
                     shards: int | None = None, max_polls: int = 0, headers: dict | None = None,
                     connect_ms: int = 1000, read_ms: int = 1000) -> DataFrame:
    """An unbounded stream of landed polls of the ``feed_url`` in ``urls``.

    The URLs are written to ``shards_path``, a new folder on shared storage, in two
    ``shards`` per core of the cluster by default.
    """
    spark = urls.sparkSession
    shards = shards or 2 * spark.sparkContext.defaultParallelism
    write_shards(urls, shards_path, shards)
    ship_package(spark)
    # The source is planned in a separate Python process; send this module's
    # code with the source instead of relying on the package being installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeedPollSource)
    return (spark.readStream.format("feed_polls").option("urls_path", shards_path)
            .option("period_s", str(period_s)).option("shards", str(shards))
            .option("headers", json.dumps(headers or {}))
            .option("max_polls", str(max_polls)).option("connect_ms", str(connect_ms))
            .option("read_ms", str(read_ms)).load())


def run_poll_stream(stream: DataFrame, sink: str, checkpoint: str, period_s: float,
                    polls: int) -> None:
    """Land ``polls`` polls of a feed stream into a Parquet sink, then stop the query.

    The query runs on processing-time micro-batches of ``period_s``; the
    calling thread stops it once the wanted polls are committed.
    """
    query = (stream.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint)
             .trigger(processingTime=f"{max(1.0, period_s)} seconds").start())
    try:
        time.sleep(1.0 + period_s * polls)
        query.processAllAvailable()
    finally:
        query.stop()
