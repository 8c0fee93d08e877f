"""Batch jobs over the labeled post set.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the tables as
``<name>.parquet`` (``labeled_posts``, ``stop_words``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.functions import text as T
from chirpline.operators.dedup import dedup_text, numeric_order, preview
from chirpline.operators.features import hashed_term_counts as hashed_counts
from chirpline.operators.features import tokenize
from chirpline.operators.split import keyed_split, seeded_split
from chirpline.plans import text_sql as S
from chirpline.plans import training
from chirpline.sources.tables import (read_labeled, read_stop_words, stop_word_list,
                                      table_path, with_label)


def labeled_path(data_dir: str) -> str:
    return table_path(data_dir, "labeled_posts")


def stop_words_of(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop-word list of a data folder."""
    return stop_word_list(read_stop_words(spark, table_path(data_dir, "stop_words")))


def load_labeled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, label, text``: three strings by position plus the integer label."""
    df = read_labeled(spark, labeled_path(data_dir))
    return with_label(df).select("item_id", "label", "text")


def stop_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stop-word lines, compared exactly."""
    return read_stop_words(spark, table_path(data_dir, "stop_words"))


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, text``: each labeled post's text through the standard cleaning profile."""
    words = stop_words_of(spark, data_dir)
    df = read_labeled(spark, labeled_path(data_dir))
    return df.select("item_id", T.clean_text(F.col("text"), words).alias("text"))


def clean_post_text_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, text``: the light profile, which keeps hashtag words and stop words."""
    df = read_labeled(spark, labeled_path(data_dir))
    return df.select("item_id", T.clean_text_light(F.col("text")).alias("text"))


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, tokens``: the kept words of the standard profile, before joining and squeezing."""
    words = stop_words_of(spark, data_dir)
    df = read_labeled(spark, labeled_path(data_dir))
    return df.select("item_id", T.clean_tokens(F.col("text"), words).alias("tokens"))


def dedup_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned texts with later repeats blanked; one row per labeled post.

    These are the prepared table's ``item_id`` and ``text`` columns.
    """
    return prepare_training_set(spark, data_dir).select("item_id", "text")


def dedup_clean_text_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct non-empty cleaned text, with its smallest item id."""
    words = stop_words_of(spark, data_dir)
    df = read_labeled(spark, labeled_path(data_dir)).select("item_id", "text")
    cleaned = training.clean_posts(df, words)
    return dedup_text(cleaned, "text", "item_id", mode="drop").select("text", "item_id")


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, sentiment, text``: written to the work folder, then read back."""
    return training.prepare_training_set(spark, labeled_path(data_dir),
                                         stop_words_of(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 prepared rows by numeric id, then text, then label (NULL first)."""
    prepared = prepare_training_set(spark, data_dir)
    order = [numeric_order("item_id"), F.col("text"), F.col("sentiment").asc_nulls_first()]
    return preview(prepared, 20, order).select("item_id", "sentiment", "text")


def keyed_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with ``side`` from a hash of the id (about 30% ``test``)."""
    return keyed_split(prepare_training_set(spark, data_dir), "item_id")


def seeded_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared, labeled rows drawn independently into train (0.7) and test (0.3), seed 28."""
    labeled = with_label(prepare_training_set(spark, data_dir))
    return seeded_split(labeled.select("item_id", "label", "text"), 0.7, 28)


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, tokens``: prepared text split as the model's first stage splits it."""
    prepared = prepare_training_set(spark, data_dir).select("item_id", "text")
    return tokenize(prepared, "text", "tokens").select("item_id", "tokens")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, bucket, count``: the model's 5,000-bucket hashed term counts, sparse."""
    prepared = prepare_training_set(spark, data_dir)
    return hashed_counts(prepared, "text", training.NUM_FEATURES, keep=("item_id",))


# Reference SQL (DuckDB, tables as views under their names) for tests of the jobs above.
LABELED_POSTS_WITH_LABEL_SQL = r"""
SELECT item_id,
       CASE WHEN regexp_matches(regexp_replace(sentiment, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(sentiment, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER)
       END AS label,
       sentiment_text AS text
FROM labeled_posts
"""

DISTINCT_STOP_WORDS_SQL = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"

_LABELED_WITH_WORDS = f"labeled_posts, {S.STOP_WORDS} sw"

CLEANED_POST_TEXT_SQL = S.cleaned_rows(_LABELED_WITH_WORDS, "sentiment_text", ["item_id"])

LIGHT_CLEANED_POST_TEXT_SQL = S.cleaned_rows("labeled_posts", "sentiment_text", ["item_id"],
                                             light=True)

CLEAN_TOKEN_LISTS_SQL = f"""
SELECT item_id, {S.tokens_sql("sentiment_text")} AS tokens
FROM labeled_posts, {S.STOP_WORDS} sw
"""

_RANKED_POSTS = f"""
WITH cleaned AS (
  SELECT item_id, sentiment, coalesce(text, '') AS text
  FROM ({S.cleaned_rows(_LABELED_WITH_WORDS, "sentiment_text", ["item_id", "sentiment"])}) c),
ranked AS (
  SELECT item_id, sentiment, text,
         row_number() OVER (PARTITION BY text
                            ORDER BY {S.numeric_id_sql("item_id")} NULLS LAST, item_id) AS rn
  FROM cleaned)
"""

FIRST_TEXT_BLANKED_SQL = _RANKED_POSTS + """
SELECT item_id, CASE WHEN text <> '' AND rn = 1 THEN text ELSE '' END AS text FROM ranked
"""

FIRST_ROW_PER_TEXT_SQL = _RANKED_POSTS + """
SELECT text, item_id FROM ranked WHERE text <> '' AND rn = 1
"""

PREPARED_POSTS_SQL = _RANKED_POSTS + """
SELECT item_id, sentiment, CASE WHEN text <> '' AND rn = 1 THEN text ELSE '' END AS text FROM ranked
"""

PREVIEW_OF_PREPARED_SQL = f"""
SELECT item_id, sentiment, text FROM ({PREPARED_POSTS_SQL}) p
ORDER BY {S.numeric_id_sql("item_id")} NULLS LAST, text, sentiment NULLS FIRST
LIMIT 20
"""

KEYED_SIDES_SQL = f"""
SELECT item_id, sentiment, text,
       CASE WHEN ('0x' || substr(md5(item_id), 1, 8))::UBIGINT % 10000 < 3000
            THEN 'test' ELSE 'train' END AS side
FROM ({PREPARED_POSTS_SQL}) p
"""

TOKENS_OF_PREPARED_SQL = f"""
SELECT item_id, string_split_regex(lower(text), '{S.WS}') AS tokens FROM ({PREPARED_POSTS_SQL}) p
"""
