"""Readers for the project's tables.

Tables are Parquet (one file or folder per table, ``<dir>/<name>.parquet``);
the labeled post set may also be read from its original CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.functions.text import parse_label

LABELED_SCHEMA = "item_id string, sentiment string, text string"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_labeled(spark: SparkSession, path: str) -> DataFrame:
    """The labeled post set as three strings taken by position.

    A ``.csv`` path is read with a header and a fixed three-string schema (no
    type inference; header names are ignored and extra columns dropped).
    Parquet input keeps its first three columns, cast to strings.
    """
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, schema=LABELED_SCHEMA,
                              enforceSchema=True, mode="PERMISSIVE")
    raw = spark.read.parquet(path)
    names = [f.strip() for f in LABELED_SCHEMA.split(",")]
    cols = raw.columns[:3]
    return raw.select(*[F.col(c).cast("string").alias(n.split()[0])
                        for c, n in zip(cols, names)])


def with_label(df: DataFrame, source: str = "sentiment", name: str = "label") -> DataFrame:
    """Add the integer class parsed from a label string; bad labels give NULL."""
    return df.withColumn(name, parse_label(F.col(source)))


def load_labeled(spark: SparkSession, path: str) -> DataFrame:
    """``item_id, label, text``: the labeled set with an integer label."""
    return with_label(read_labeled(spark, path)).select("item_id", "label", "text")


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Stop words as a set of lines: no trimming or case folding."""
    if path.lower().endswith(".parquet"):
        raw = spark.read.parquet(path)
        lines = raw.select(F.col(raw.columns[0]).cast("string").alias("word"))
    else:
        lines = spark.read.text(path).select(F.col("value").alias("word"))
    return lines.where(F.col("word").isNotNull()).distinct()


def stop_word_list(words: DataFrame) -> list[str]:
    """Collect the (small, fixed) stop-word set so it can travel as literals."""
    return sorted(r["word"] for r in words.select("word").distinct().collect())
