"""Running (prefix) aggregates that stay distributed.

A window ordered over a whole table, or over one hot group, runs in a single
task.  These helpers cut the order into ranges first: rows get a range id
from a few quantile cut points, a window runs per (group, range), and each
range then adds the total of all ranges before it.  The table of range totals
has at most ``groups x ranges`` rows and is combined with a small windowed
pass, so no task ever holds a whole group.  The number of ranges grows with
the table, so a range never does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANGE, _VALUE = "_range", "_range_value"
LEAST_RANGES = 64
RANGE_ROWS = 100_000


def _cut_points(df: DataFrame, order_col: str, ranges: int) -> list[float]:
    """Ascending, de-duplicated quantile cut points of ``order_col``.

    The list has fewer than ``ranges`` values: one number per 100,000 rows at most.
    """
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.where(F.col(order_col).isNotNull()).approxQuantile(order_col, probs, 1 / (16 * ranges))
    return sorted(set(cuts))


def _with_range(df: DataFrame, order_col: str, cuts: list[float]) -> DataFrame:
    """``df`` with the number of cut points up to each value, found by binary search."""
    if not cuts:
        return df.withColumn(_RANGE, F.lit(0.0))
    buckets = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol=_VALUE, outputCol=_RANGE,
                         handleInvalid="keep")
    return buckets.transform(df.withColumn(_VALUE, F.col(order_col).cast("double"))).drop(_VALUE)


def running_aggregate(df: DataFrame, order_col: str, value_cols: Sequence[str],
                      how: str = "sum", partition_cols: Sequence[str] = (),
                      descending: bool = False, exclusive: bool = False,
                      ranges: int | None = None, prefix: str = "run_",
                      cut_source: DataFrame | None = None) -> DataFrame:
    """Add ``<prefix><col>``: the running sum or max of each value column.

    Rows are taken in ``order_col`` order (high to low when ``descending``)
    within each ``partition_cols`` group; ``order_col`` values must be
    distinct within a group.  ``exclusive`` leaves out the row itself (NULL
    for a group's first row when ``how="max"``, 0 for sums).

    ``cut_source`` is any DataFrame with ``order_col`` to take the range cut
    points from.  When ``df`` is an aggregate, pass the column it came from:
    the quantile pass then reads one pruned column instead of running the
    aggregate's scan and shuffle a second time.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    parts = list(partition_cols)
    source = cut_source if cut_source is not None else df
    cuts = _cut_points(source, order_col, ranges or max(LEAST_RANGES, source.count() // RANGE_ROWS))
    ranged = _with_range(df, order_col, cuts)
    # Ranges run high-to-low for a descending order.
    range_order = F.col(_RANGE).desc() if descending else F.col(_RANGE).asc()
    row_order = F.col(order_col).desc() if descending else F.col(order_col).asc()

    inner_end = -1 if exclusive else Window.currentRow
    inner = Window.partitionBy(*parts, _RANGE).orderBy(row_order).rowsBetween(
        Window.unboundedPreceding, inner_end)
    with_inner = ranged
    for c in value_cols:
        with_inner = with_inner.withColumn(f"_in_{c}", agg(c).over(inner))

    totals = ranged.groupBy(*parts, _RANGE).agg(*[agg(c).alias(f"_tot_{c}") for c in value_cols])
    before = Window.partitionBy(*parts).orderBy(range_order).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, _RANGE,
                            *[agg(f"_tot_{c}").over(before).alias(f"_off_{c}") for c in value_cols])

    out = with_inner.join(offsets, on=[*parts, _RANGE], how="left")
    for c in value_cols:
        if how == "sum":
            value = F.coalesce(F.col(f"_in_{c}"), F.lit(0)) + F.coalesce(F.col(f"_off_{c}"), F.lit(0))
        else:
            value = F.greatest(F.col(f"_in_{c}"), F.col(f"_off_{c}"))
        out = out.withColumn(f"{prefix}{c}", value)
    return out.drop(_RANGE, *[f"_in_{c}" for c in value_cols], *[f"_off_{c}" for c in value_cols])
