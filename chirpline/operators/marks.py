"""Per-feed high-water marks: keep only entries newer than what a feed sent.

Rule, per feed, with polls taken in ``poll_id`` order and the mark starting
below every value:

* ``p`` and ``u`` are the published and updated times, a missing one taken
  from the poll's fetch time (or, with ``missing_updated="published"``, a
  missing ``u`` taken from ``p``);
* an entry is emitted when ``max(p, u)`` is strictly above the mark as it
  stood before its poll (the mark does not move within a poll);
* after the poll the mark becomes the largest of the old mark and, over the
  emitted entries, ``u`` (``p`` where ``u`` is 0).

An entry that is not emitted has ``u`` (or ``p``) at or below the mark, so
the mark after a poll equals the running maximum of that value over *all*
entries of the feed's polls so far.  That turns a sequential scan into a
running max over a per-poll table, which :func:`running_aggregate` computes
without putting a hot feed into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpline.operators.running import running_aggregate

FEED = "feed_url"
POLL = "poll_id"
MARK_COLUMNS = (FEED, POLL, "fetched_ms", "published_ms", "updated_ms")


def entry_times(df: DataFrame, missing_updated: str = "fetched") -> DataFrame:
    """Replace NULL ``published_ms``/``updated_ms`` as the rule says."""
    if missing_updated not in ("fetched", "published"):
        raise ValueError("missing_updated must be 'fetched' or 'published'")
    p = F.coalesce(F.col("published_ms"), F.col("fetched_ms"))
    u_default = F.col("fetched_ms") if missing_updated == "fetched" else p
    u = F.coalesce(F.col("updated_ms"), u_default)
    return df.withColumn("published_ms", p).withColumn("updated_ms", u)


def newest_time() -> Column:
    return F.greatest(F.col("published_ms"), F.col("updated_ms"))


def mark_time() -> Column:
    return F.when(F.col("updated_ms") == 0, F.col("published_ms")).otherwise(F.col("updated_ms"))


def marks_before_polls(entries: DataFrame, prior: DataFrame | None = None,
                       poll_ids: DataFrame | None = None) -> DataFrame:
    """``feed_url, poll_id, mark``: each feed's mark just before each poll.

    ``entries`` already has filled times (:func:`entry_times`).  ``prior``
    (``feed_url, mark``) carries marks from earlier input, for streams.
    ``poll_ids`` (a ``poll_id`` column, e.g. of the raw scan) is where the
    poll-id ranges are sampled from.
    """
    per_poll = entries.groupBy(FEED, POLL).agg(F.max(mark_time()).alias("poll_mark"))
    running = running_aggregate(per_poll, POLL, ["poll_mark"], how="max",
                                partition_cols=[FEED], exclusive=True, cut_source=poll_ids)
    marks = running.select(FEED, POLL, F.col("run_poll_mark").alias("mark"))
    if prior is not None:
        marks = (marks.join(prior.select(FEED, F.col("mark").alias("_prior")), FEED, "left")
                 .select(FEED, POLL, F.greatest("mark", "_prior").alias("mark")))
    return marks


def new_entries(entries: DataFrame, missing_updated: str = "fetched",
                prior: DataFrame | None = None) -> DataFrame:
    """The emitted entries, all input columns kept, times filled.

    Identical rows count once. The marks need five columns and no dedup, since a
    maximum ignores copies; only the rows that pass are compared in full, as they
    came, before their missing times are filled.
    """
    cols = entries.columns
    marks = marks_before_polls(entry_times(entries.select(*MARK_COLUMNS), missing_updated), prior,
                               poll_ids=entries.select(POLL))
    filled = entry_times(entries.join(marks, [FEED, POLL], "left")
                         .withColumns({"_published": F.col("published_ms"),
                                       "_updated": F.col("updated_ms")}), missing_updated)
    emitted = filled.where(F.col("mark").isNull() | (newest_time() > F.col("mark")))
    return emitted.drop("mark").dropDuplicates().select(*cols)


def advance_marks(entries: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """``feed_url, mark`` after all polls of ``entries`` (times filled).

    Taking the maximum over every entry equals taking it over the emitted
    ones (see the module notes), so this needs no emission step.
    """
    new = entries.groupBy(FEED).agg(F.max(mark_time()).alias("mark"))
    if prior is None:
        return new
    both = prior.select(FEED, F.col("mark").alias("_m0")).join(new, FEED, "full")
    return both.select(FEED, F.greatest("mark", "_m0").alias("mark"))
