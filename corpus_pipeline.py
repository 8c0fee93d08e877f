"""From raw documents to training data.

Each stage works on all that the one before it kept, and its result is written as
Parquet before the next one reads it, so a lost executor never costs more than one
stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.llm.jaccard_join import one_of_each
from chirpline.llm.line_dedup import dedup_lines
from chirpline.llm.mixing import stored_place, training_order
from chirpline.llm.quality import THRESHOLD, train_on_quality, with_scores
from chirpline.llm.sentencepiece_codec import encode_documents
from chirpline.llm.token_counts import model_file
from chirpline.session import run_path
from chirpline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on their labels, accepts.

    A null text is judged as the empty one. Repeated rows share one fate.
    """
    machine = train_on_quality(docs, read_table(spark, sf_dir, "labels"))
    return with_scores(docs, machine, out_col="_quality").where(F.col("_quality") >= THRESHOLD).select(*docs.columns)


def drop_spread_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sources have; those left without any word go.

    Copied pages stay whole here, or the next stage couldn't tell that they are copies.
    Null texts have no lines and stay. Repeated rows are treated alike.
    """
    left = dedup_lines(docs, keep_copied_pages=True, removed_col="_lines_gone").where(
        (F.col("_lines_gone") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = F.when(F.col("_lines_gone") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Null texts and texts without words are copies of nothing, so each id stays once.
    """
    return one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often and in the order that the source mix takes them.

    Null texts and texts without words are not taken. A null source is a source of its own.
    """
    return training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of every document and its ``position`` in training order.

    ``docs`` is the mix as it was written; sorting the result by ``position`` gives its order
    again. Null texts have no tokens. Repeated rows each give a row.
    """
    return encode_documents(docs.withColumn("position", stored_place()), model_file("piece_bpe_32k.model"),
                            keep=("position",))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_spread_lines),
    ("near copies", keep_one_of_each),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the token ids, to be read by ``position``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
