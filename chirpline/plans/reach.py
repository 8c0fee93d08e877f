"""How posts and hashtags travel over feeds.

Posts are compared by their cleaned title, which no longer has repost marks, mentions,
hashtags or case, so a repost equals the post it repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.plans import text_sql as S
from chirpline.plans.feeds import entries_of, feed_urls_from_tags, title_text, title_texts_sql
from chirpline.plans.posts import stop_words_of

# A hashtag's word: letters, digits and "_" of any script.
HASHTAG_WORD = r"#([\p{L}\p{Nd}_]+)"


def repost_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that two or more feeds carry: ``text, n_feeds, first_feed_url, first_ms, spread_ms``.

    A feed has a post from the earliest time at which an entry of it was published, or
    fetched where the feed gave no date. ``spread_ms`` is the time from the first feed to
    the last; of feeds with the same time, the smallest URL is the first. Repeated rows
    and further polls of an entry change nothing.
    """
    entries = entries_of(spark, data_dir).withColumn("ms", F.coalesce("published_ms", "fetched_ms"))
    texts = title_text(entries, stop_words_of(spark, data_dir), ("feed_url", "ms"))
    # One row per text and feed first: a post that a busy feed repeats is combined where it is read.
    by_feed = texts.groupBy("text", "feed_url").agg(F.min("ms").alias("ms"))
    first = F.min(F.struct("ms", "feed_url"))
    return (by_feed.groupBy("text")
            .agg(F.count(F.lit(1)).alias("n_feeds"), first.alias("first"), F.max("ms").alias("last_ms"))
            .where(F.col("n_feeds") >= 2)
            .select("text", "n_feeds", F.col("first.feed_url").alias("first_feed_url"),
                    F.col("first.ms").alias("first_ms"), (F.col("last_ms") - F.col("first.ms")).alias("spread_ms")))


def hashtags_of(title: Column) -> Column:
    """The distinct hashtags of a title, in lower case and without ``#``."""
    found = F.regexp_extract_all(title, F.lit(HASHTAG_WORD), F.lit(1))
    return F.array_distinct(F.transform(found, F.lower))


def unfollowed_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags of delivered posts that no request follows: ``hashtag, n_posts, n_feeds``.

    ``n_posts`` counts distinct posts, so polls, reposts and repeated rows add nothing.
    Requests and posts are compared in lower case and without leading ``#``.
    """
    tagged = entries_of(spark, data_dir).where(F.contains("title", F.lit("#")))
    texts = title_text(tagged, stop_words_of(spark, data_dir), ("feed_url", "title"))
    uses = texts.select("text", "feed_url", F.explode(hashtags_of(F.col("title"))).alias("hashtag"))
    counts = uses.groupBy("hashtag").agg(F.countDistinct("text").alias("n_posts"),
                                         F.countDistinct("feed_url").alias("n_feeds"))
    followed = feed_urls_from_tags(spark, data_dir).select(
        F.lower(F.regexp_replace("tag", "^#+", "")).alias("hashtag")).distinct()
    # Joined after counting, when a hashtag is one row however many posts carry it; Spark
    # moves the join before the count only if the followed tags are few enough to broadcast.
    return counts.join(followed, "hashtag", "left_anti")


# Reference SQL (DuckDB, tables as views under their names) for tests of the jobs above.
REPOST_SPREAD_SQL = f"""
WITH by_feed AS (
  SELECT text, feed_url, min(coalesce(published_ms, fetched_ms)) AS ms
  FROM ({title_texts_sql(["feed_url", "published_ms", "fetched_ms"])}) t GROUP BY text, feed_url),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY text ORDER BY ms, feed_url) AS place,
         count(*) OVER (PARTITION BY text) AS n_feeds, max(ms) OVER (PARTITION BY text) AS last_ms
  FROM by_feed)
SELECT text, n_feeds, feed_url AS first_feed_url, ms AS first_ms, last_ms - ms AS spread_ms
FROM ranked WHERE place = 1 AND n_feeds > 1
"""

UNFOLLOWED_HASHTAGS_SQL = rf"""
WITH uses AS (
  SELECT text, feed_url, lower(unnest(regexp_extract_all(title, '#([\p{{L}}\p{{Nd}}_]+)', 1))) AS hashtag
  FROM ({title_texts_sql(["feed_url", "title"])}) t),
followed AS (
  SELECT lower(ltrim({S.java_trim_sql("piece")}, '#')) AS hashtag
  FROM (SELECT unnest(string_split(tag_arg, ',')) AS piece FROM tag_requests) p)
SELECT hashtag, count(DISTINCT text) AS n_posts, count(DISTINCT feed_url) AS n_feeds
FROM uses WHERE NOT EXISTS (SELECT 1 FROM followed f WHERE f.hashtag = uses.hashtag)
GROUP BY hashtag
"""
