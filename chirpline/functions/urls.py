"""Search-feed URLs from raw hashtag arguments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpline.functions.text import java_trim


def split_tags(arg: Column) -> Column:
    """Comma-separated tags, each trimmed (U+0000..U+0020), empty pieces dropped.

    The split comes before encoding, so ``cat,dog`` gives two tags.
    """
    pieces = F.transform(F.split(arg, ",", -1), lambda p: java_trim(p))
    return F.filter(pieces, lambda p: F.length(p) > 0)


def form_encode(c: Column) -> Column:
    """Form encoding of the UTF-8 text: keeps ``A-Za-z0-9.-*_``, space becomes ``+``."""
    return F.url_encode(c)


def feed_urls(df: DataFrame, arg_col: str, prefix_col: str | None, default_prefix: str,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per tag: ``keep..., pos (1-based), tag, feed_url``.

    A NULL or empty argument gives no rows; a repeated tag gives repeated rows.
    """
    prefix = F.lit(default_prefix)
    if prefix_col:
        prefix = F.coalesce(F.col(prefix_col), prefix)
    exploded = df.select(*keep, prefix.alias("_prefix"),
                         F.posexplode(split_tags(F.col(arg_col))).alias("_pos", "tag"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "tag",
                           F.concat(F.col("_prefix"), form_encode(F.col("tag"))).alias("feed_url"))
