"""Batch jobs over landed feed polls (``feed_polls``): parse, isolate failures, flatten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.sources import feeds
from chirpline.sources.tables import read_table


def polls_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed polls, repeated copies (same ``poll_id``) counted once."""
    return read_table(spark, data_dir, "feed_polls").dropDuplicates(["poll_id"])


def parse_feed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every well-formed body, in the full nested entry schema."""
    return feeds.parse_entries(feeds.classify_polls(polls_of(spark, data_dir)))


def feed_poll_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that yield no feed, with ``reason`` ``fetch`` or ``parse``."""
    return feeds.poll_failures(feeds.classify_polls(polls_of(spark, data_dir)))


def feed_entry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parsed entry: poll, feed type and title, entry id and title."""
    entries = parse_feed_polls(spark, data_dir)
    return entries.select("poll_id", "feed_url", "fetched_ms",
                          F.col("source.feed_type").alias("feed_type"),
                          F.col("source.title").alias("feed_title"), "uri", "title")


def entry_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entry link: the primary link (title ``''``) first, then every listed link."""
    entries = parse_feed_polls(spark, data_dir)
    return entries.select("poll_id", "uri", F.posexplode("links").alias("p", "l")).select(
        "poll_id", "uri", (F.col("p") + 1).cast("int").alias("pos"),
        F.col("l.href").alias("href"), F.col("l.title").alias("link_title"))


def entry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published and updated millis; a missing or unreadable date is the fetch time."""
    entries = parse_feed_polls(spark, data_dir)
    return entries.select("poll_id", "uri",
                          F.coalesce("published_ms", "fetched_ms").alias("published_ms"),
                          F.coalesce("updated_ms", "fetched_ms").alias("updated_ms"))


def entry_enclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per attachment: URL, media type and length."""
    entries = parse_feed_polls(spark, data_dir)
    return entries.select("poll_id", "uri", F.explode("enclosures").alias("x")).select(
        "poll_id", "uri", F.col("x.url").alias("url"),
        F.col("x.enclosure_type").alias("enclosure_type"), F.col("x.length").alias("length"))


def entry_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per author or contributor: name, URI and e-mail."""
    entries = parse_feed_polls(spark, data_dir)
    people = F.concat(
        F.transform("authors", lambda p: F.struct(F.lit("author").alias("role"), p.alias("p"))),
        F.transform("contributors",
                    lambda p: F.struct(F.lit("contributor").alias("role"), p.alias("p"))))
    return entries.select("poll_id", "uri", F.explode(people).alias("x")).select(
        "poll_id", "uri", F.col("x.role").alias("role"), F.col("x.p.name").alias("name"),
        F.col("x.p.uri").alias("person_uri"), F.col("x.p.email").alias("email"))


def entry_content_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per content block or description: part, text and declared type."""
    entries = parse_feed_polls(spark, data_dir)
    blocks = F.concat(
        F.transform("content", lambda b: F.struct(F.lit("content").alias("part"), b.alias("b"))),
        F.when(F.col("description").isNotNull(),
               F.array(F.struct(F.lit("description").alias("part"), F.col("description")
                                .alias("b")))).otherwise(F.array()))
    return entries.select("poll_id", "uri", F.explode(blocks).alias("x")).select(
        "poll_id", "uri", F.col("x.part").alias("part"), F.col("x.b.value").alias("value"),
        F.col("x.b.content_type").alias("content_type"))
