"""Joins of many rows with one row per key, when some keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 4096


def join_weighted(rows: DataFrame, keyed: DataFrame, key: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` with ``keyed``, which has one row per ``key``.

    ``keyed`` has a column ``weight``, the number of rows with the key; it isn't returned.
    A shuffle would put all rows of a key into one task. Keys with more than a 4096th of
    the ``total`` number of rows can't be more than 4,096, so they are broadcast and their
    rows stay where they are.
    """
    least = total // SHARES
    hot = F.broadcast(keyed.where(F.col("weight") > least).drop("weight"))
    rest = keyed.where(F.col("weight") <= least).drop("weight")
    return rows.join(hot, key).unionByName(rows.join(hot.select(*key), key, "left_anti").join(rest, key))
