"""Global text dedup: the first occurrence of a text keeps it.

"First" is the smallest value of an order key (an id, compared as a number
where the caller says so).  The plan is built to survive hot texts: the
winner of each text is found with a pre-aggregated ``groupBy`` (map-side
partial ``min``), and rows meet their winner through a join on
``(text, order key)``, which hashes a hot text's rows across many tasks
instead of sending them to one.  Empty text never counts as a duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_K_NUM = "_dedup_num"
_K_RAW = "_dedup_raw"
_FIRST = "_dedup_first"

# Order keys that cannot be read as a number sort after every number.
_NO_NUMBER = "99999999999999999999999999999999999999"


def numeric_order(c: Column | str) -> Column:
    """Sort key of an id written as a decimal numeral ("10" after "2")."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string").try_cast("decimal(38,0)"),
                      F.lit(_NO_NUMBER).cast("decimal(38,0)"))


def _with_keys(df: DataFrame, order_col: str, numeric: bool) -> DataFrame:
    num = numeric_order(order_col) if numeric else F.lit(0).cast("decimal(38,0)")
    return (df.withColumn(_K_NUM, num)
              .withColumn(_K_RAW, F.coalesce(F.col(order_col).cast("string"), F.lit(""))))


def dedup_text(df: DataFrame, text_col: str, order_col: str, mode: str = "blank",
               numeric: bool = True) -> DataFrame:
    """Keep each non-empty text only on its first row.

    ``mode="blank"`` keeps every row and sets later repeats to ``""`` (row
    count preserved); ``mode="drop"`` keeps one row per distinct non-empty
    text.  NULL text is treated as ``""``.  Rows tying on the order key (exact
    copies) are resolved so that exactly one of them keeps the text.
    """
    if mode not in ("blank", "drop"):
        raise ValueError("mode must be 'blank' or 'drop'")
    cols = df.columns
    keyed = _with_keys(df.withColumn(text_col, F.coalesce(F.col(text_col), F.lit(""))),
                       order_col, numeric)
    nonempty = keyed.where(F.length(text_col) > 0)
    if mode == "drop":
        others = [c for c in cols if c != text_col]
        best = F.min(F.struct(F.col(_K_NUM), F.col(_K_RAW), *[F.col(c) for c in others]))
        return (nonempty.groupBy(text_col).agg(best.alias("_w"))
                .select(*[F.col(text_col) if c == text_col else F.col("_w")[c].alias(c)
                          for c in cols]))
    # The minimum per text is taken where the rows are, so only one row per text and
    # task is shuffled for it.
    winners = (nonempty.groupBy(text_col).agg(F.min(F.struct(_K_NUM, _K_RAW)).alias("_w"))
               .select(text_col, F.col("_w")[_K_NUM].alias(_K_NUM),
                       F.col("_w")[_K_RAW].alias(_K_RAW), F.lit(True).alias(_FIRST)))
    joined = keyed.join(winners, on=[text_col, _K_NUM, _K_RAW], how="left")
    # Copies of the winning row share its keys; the window is partitioned by
    # the join keys, so it reuses the join's partitioning.
    copy_rank = F.row_number().over(
        Window.partitionBy(text_col, _K_NUM, _K_RAW).orderBy(F.lit(0)))
    kept = F.when(F.col(_FIRST) & (copy_rank == 1), F.col(text_col)).otherwise(F.lit(""))
    return joined.withColumn(text_col, kept).select(*cols)


def first_by_text(df: DataFrame, text_col: str, order_col: str,
                  numeric: bool = True) -> DataFrame:
    """One row per distinct non-empty text: the row with the smallest order key."""
    return dedup_text(df, text_col, order_col, mode="drop", numeric=numeric)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in a repeatable order when ``order_by`` is given.

    A sort followed by a limit plans as a distributed top-k
    (``TakeOrderedAndProject``): each task keeps ``n`` rows.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
