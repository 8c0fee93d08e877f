"""Train/test splits.

The keyed split derives the side from a hash of the id alone, so it does not
change with partitioning, row order or reruns, and copies of a row share a
side.  The seeded split draws each row independently, like
``DataFrame.randomSplit``; its draw may change with partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000


def hash_bucket(key: Column | str, buckets: int = BUCKETS) -> Column:
    """Bucket in [0, buckets) from the first 32 bits of the MD5 of the key's text."""
    key = F.col(key) if isinstance(key, str) else key
    prefix = F.substring(F.md5(F.coalesce(key.cast("string"), F.lit(""))), 1, 8)
    return F.pmod(F.conv(prefix, 16, 10).cast("bigint"), F.lit(buckets))


def keyed_side(key: Column | str, test_fraction: float = 0.3) -> Column:
    """``'test'`` for about ``test_fraction`` of the ids, else ``'train'``."""
    cut = int(round(test_fraction * BUCKETS))
    return F.when(hash_bucket(key) < cut, F.lit("test")).otherwise(F.lit("train"))


def keyed_split(df: DataFrame, key_col: str, test_fraction: float = 0.3,
                side_col: str = "side") -> DataFrame:
    return df.withColumn(side_col, keyed_side(key_col, test_fraction))


def seeded_split(df: DataFrame, train_weight: float = 0.7, seed: int = 28,
                 side_col: str = "side") -> DataFrame:
    """Each row independently lands on ``train`` with probability ``train_weight``."""
    return df.withColumn(side_col, F.when(F.rand(seed) < train_weight, F.lit("train"))
                         .otherwise(F.lit("test")))
