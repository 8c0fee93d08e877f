"""Sharding by extendible hashing, until every shard fits its byte limit.

A directory maps leading bits of a document's hash to its shard. A bucket that is
too large splits on one more bit; all others keep theirs. So shards stay within
the limit without sorting anything, and a document's shard follows from its hash.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpline.session import ship_package
from chirpline.sources.tables import read_table

SHARD_BYTES = 8 << 20
PASS_BITS = 8  # bits that one pass over the hashes can split on
HASH_BITS = 56
CELLS_SCHEMA = "cell long, depth int, shard_bytes long, shard_docs long"


def split_bucket(cells: dict[int, tuple[int, int]], limit: int, bits: int = PASS_BITS,
                 last: bool = False) -> list[tuple[int, int | None, int, int]]:
    """Split one bucket bit by bit: ``(cell, bits used, bytes, documents)`` of each cell.

    ``cells`` has bytes and documents by the next ``bits`` bits of the hash. A
    single cell that is still too large gets None: it needs a further pass,
    unless it holds a single document or no bits are left (``last``).
    """
    out, open_ = [], [(0, 0, sorted(cells))]
    while open_:
        used, prefix, inside = open_.pop()
        size, docs = (sum(cells[c][i] for c in inside) for i in (0, 1))
        if size <= limit or docs == 1 or used == bits:
            fits = size <= limit or docs == 1 or last
            out += [(c, used if fits else None, size, docs) for c in inside]
            continue
        for bit in (0, 1):
            half = [c for c in inside if c >> (bits - used - 1) & 1 == bit]
            if half:
                open_.append((used + 1, prefix << 1 | bit, half))
    return out


def _leading(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def _content(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, shard, depth, shard_bytes, shard_docs``.

    ``shard`` is the bits that lead to the document's shard, written as 0 and 1
    (empty if everything fits into one), ``depth`` their number. ``shard_bytes``
    never exceeds ``limit``, except where one document alone does.

    Null texts have no bytes. Repeated rows are numbered, so that their hashes
    differ and any number of them spreads over shards like other documents.
    Other columns are not read. An empty table gives an empty result.
    """
    return _assigned(docs, limit, id_col, text_col).drop("_content", "_copy")


def _assigned(docs: DataFrame, limit: int, id_col: str, text_col: str) -> DataFrame:
    """See :func:`assign_shards`; with the hash of each row and its number among equal ones."""
    spark = docs.sparkSession
    ship_package(spark)
    sized = (docs.select(F.col(id_col).alias("doc_id"),
                         F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("n_bytes"),
                         _content(id_col, text_col).alias("_content"))
             .groupBy("doc_id", "n_bytes", "_content").agg(F.count("*").alias("_rows"))
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
             .select("doc_id", "n_bytes", "_content", "_copy", F.xxhash64("_content", "_copy").alias("_key")))
    # Ids and sizes only; the passes below read them and not the texts again.
    left, done = sized.checkpoint(), []
    for depth in range(0, HASH_BITS, PASS_BITS):
        last = depth + PASS_BITS >= HASH_BITS

        def split(bucket: pd.DataFrame) -> pd.DataFrame:
            cells = {c % (1 << PASS_BITS): (b, n) for c, b, n in
                     zip(bucket["cell"].tolist(), bucket["bytes"].tolist(), bucket["docs"].tolist())}
            parent = bucket["cell"].iloc[0] >> PASS_BITS << PASS_BITS
            return pd.DataFrame([(parent + c, -1 if used is None else depth + used, size, n)
                                 for c, used, size, n in split_bucket(cells, limit, last=last)],
                                columns=["cell", "depth", "shard_bytes", "shard_docs"])

        keyed = left.withColumn("cell", _leading(F.col("_key"), depth + PASS_BITS))
        cells = (keyed.groupBy("cell").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("docs"))
                 .groupBy(F.shiftright("cell", PASS_BITS)).applyInPandas(split, CELLS_SCHEMA).checkpoint())
        placed = keyed.join(cells, "cell")
        done.append(placed.where("depth >= 0"))
        if cells.where("depth < 0").isEmpty():
            break
        left = placed.where("depth < 0").select("doc_id", "n_bytes", "_content", "_copy", "_key")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    bits = F.lpad(F.conv(F.hex("_key"), 16, 2), 64, "0")
    return out.select("doc_id", "n_bytes", F.substring(bits, F.lit(1), F.col("depth")).alias("shard"),
                      "depth", "shard_bytes", "shard_docs", "_content", "_copy")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write ``docs`` as Parquet, one folder ``shard=<bits>`` per shard, under a new ``path``.

    Every row is written once; rows that are equal in id and text are numbered and may go
    to different shards. All columns stay; one named ``shard`` is replaced.
    """
    shards = _assigned(docs, limit, id_col, text_col).select(
        "_content", "_copy", F.concat(F.lit("b"), "shard").alias("_shard"))
    copies = Window.partitionBy("_content").orderBy(F.lit(0))
    (docs.withColumn("_content", _content(id_col, text_col)).withColumn("_copy", F.row_number().over(copies))
     .join(shards, ["_content", "_copy"]).drop("_content", "_copy")
     .withColumn("shard", F.col("_shard")).drop("_shard")
     .repartition("shard").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, at 8 MB of text a shard at most."""
    return assign_shards(read_table(spark, data_dir, "documents"))
