"""Batch jobs over delivered feed entries (``feed_entries``) and tag requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.functions.text import clean_text, java_trim
from chirpline.functions.urls import feed_urls
from chirpline.operators import marks
from chirpline.plans import text_sql as S
from chirpline.plans import training
from chirpline.plans.posts import labeled_path, stop_words_of
from chirpline.sources.tables import read_table

# Search prefix used when a request names none.
DEFAULT_SEARCH_PREFIX = "https://search.example.net/feed?order=recent&q=%23"
ENTRY_KEYS = ("feed_url", "poll_id", "uri", "title")
# Size of the distinct-count sketch as a power of 2; its standard error is 1.6%.
SKETCH_BITS = 12


def computed_once(expr: Column, name: str) -> Column:
    """A column Spark evaluates once even when later filters use it.

    A filter on a projected expression is pushed below the projection by
    copying the expression; a generator output cannot be copied that way.
    """
    return F.explode(F.array(expr)).alias(name)


def drop_empty(df: DataFrame, col: str = "text") -> DataFrame:
    """Rows whose ``col`` is a non-empty string."""
    return df.where(F.length(col) > 0)


def title_text(entries: DataFrame, stop_words: list[str], keep=ENTRY_KEYS) -> DataFrame:
    """``keep..., text``: the trimmed title cleaned; NULL titles and empty texts dropped."""
    text = clean_text(java_trim(F.col("title")), stop_words)
    cleaned = (entries.where(F.col("title").isNotNull())
               .select(*keep, computed_once(text, "text")))
    return drop_empty(cleaned, "text")


def entries_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_entries")


def entry_title_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered entries with their trimmed, cleaned title; empty texts dropped."""
    return title_text(entries_of(spark, data_dir), stop_words_of(spark, data_dir))


def score_feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every delivered entry's cleaned title with the saved model (loaded once)."""
    words = stop_words_of(spark, data_dir)
    model = training.load_model(training.saved_model(spark, labeled_path(data_dir), words))
    texts = title_text(entries_of(spark, data_dir), words, ("feed_url", "poll_id", "uri"))
    return training.predict(model, texts).select("feed_url", "poll_id", "uri", "text",
                                                 "prediction")


NEW_ENTRY_COLUMNS = ("feed_url", "poll_id", "tag", "uri", "title", "published_ms", "updated_ms")


def new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries newer than their feed's mark, poll by poll (missing dates: fetch time)."""
    return marks.new_entries(entries_of(spark, data_dir)).select(*NEW_ENTRY_COLUMNS)


def new_entries_published_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`new_entries`, a missing updated date taken from published."""
    return (marks.new_entries(entries_of(spark, data_dir), missing_updated="published")
            .select(*NEW_ENTRY_COLUMNS))


def approx_distinct_clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: delivered rows with text, and an estimate of distinct cleaned titles.

    HyperLogLog sketches merge map-side, so a hot feed costs one sketch per task,
    never one task for the whole feed; the sketch of a quiet feed stays small.
    """
    texts = entry_title_text(spark, data_dir)
    return texts.groupBy("feed_url").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("text", SKETCH_BITS)).alias("approx_distinct"))


def feed_urls_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``request_id, pos, tag, feed_url``: one search-feed URL per requested tag."""
    requests = read_table(spark, data_dir, "tag_requests")
    return feed_urls(requests, "tag_arg", "search_prefix", DEFAULT_SEARCH_PREFIX,
                     keep=("request_id",))


def _new_entries_sql(missing_updated: str) -> str:
    u_default = "fetched_ms" if missing_updated == "fetched" else "coalesce(published_ms, fetched_ms)"
    return f"""
WITH base AS (SELECT DISTINCT * FROM feed_entries),
t AS (SELECT feed_url, poll_id, tag, uri, title, coalesce(published_ms, fetched_ms) AS p,
             coalesce(updated_ms, {u_default}) AS u FROM base),
polls AS (SELECT feed_url, poll_id, max(CASE WHEN u = 0 THEN p ELSE u END) AS m
          FROM t GROUP BY feed_url, poll_id),
marks AS (SELECT feed_url, poll_id,
                 max(m) OVER (PARTITION BY feed_url ORDER BY poll_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
          FROM polls)
SELECT t.feed_url, t.poll_id, t.tag, t.uri, t.title, t.p AS published_ms, t.u AS updated_ms
FROM t JOIN marks USING (feed_url, poll_id)
WHERE mark IS NULL OR greatest(p, u) > mark
"""


# Reference SQL (DuckDB, tables as views under their names): entries above the
# running maximum of earlier polls' mark values, per feed.
NEW_ENTRIES_SQL = _new_entries_sql("fetched")
NEW_ENTRIES_PUBLISHED_FALLBACK_SQL = _new_entries_sql("published")


def title_texts_sql(keep: list[str]) -> str:
    """SQL for ``keep..., text``: delivered entries with a cleaned title."""
    return f"""
SELECT {", ".join(keep)}, text FROM (
  {S.cleaned_rows(f"(SELECT *, {S.java_trim_sql('title')} AS trimmed FROM feed_entries "
                  f"WHERE title IS NOT NULL) e, {S.STOP_WORDS} sw", "trimmed", keep)}) t
WHERE text <> ''
"""


TITLE_TEXTS_SQL = title_texts_sql(["feed_url", "poll_id", "uri", "title"])

# Form encoding from DuckDB's URL encoding: space as '+', '*' kept, '~' escaped.
FEED_URLS_SQL = rf"""
WITH pieces AS (
  SELECT request_id, coalesce(search_prefix, '{DEFAULT_SEARCH_PREFIX}') AS prefix,
         list_filter(list_transform(string_split(tag_arg, ','),
                                    lambda p: {S.java_trim_sql("p")}),
                     lambda p: length(p) > 0) AS tags
  FROM tag_requests WHERE tag_arg IS NOT NULL),
exploded AS (
  SELECT request_id, prefix, unnest(tags) AS tag, unnest(generate_series(1, len(tags))) AS pos
  FROM pieces)
SELECT request_id, CAST(pos AS INTEGER) AS pos, tag,
       prefix || replace(replace(replace(url_encode(tag), '%20', '+'), '~', '%7E'), '%2A', '*')
         AS feed_url
FROM exploded
"""
