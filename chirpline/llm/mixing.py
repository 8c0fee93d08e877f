"""Mixing sources to target weights along a training run.

Every source has a weight schedule over the run. Its integral gives the share
of words that the source owes; the cumulative demand, inverted, gives every
document its position in the run; and the documents are range-sorted by it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpline.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 2.0
# The queue of a source is cut into 2 to this power hash ranges for its running
# total, so a source with a third of all rows still spreads over every task.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target``: the words that each source owes to the mix.

    ``sizes`` has ``source`` and ``source_size``. Sources by code point, null
    last, take the ``weights`` in turn and share ``share`` times all words. None
    owes more than ``most_repeats`` times its size: whatever exceeds that is
    shared anew by weight among the others, until none is above.

    That end state needs no rounds. A source is full exactly when its room per
    weight lies below some level of words per weight. With the sources in order
    of room, let those before a source be full and spread what is left over the
    others: this level rises while sources fill up and falls from then on, so
    the largest one is the level sought.
    """
    # One row per source: nothing of the documents themselves meets here.
    turn = Window.orderBy(F.col("source").isNull(), "source")
    before = (Window.orderBy("_room", F.col("source").isNull(), "source")
              .rowsBetween(Window.unboundedPreceding, -1))
    everything = Window.partitionBy()
    weighed = sizes.withColumn("_weight", in_turn(weights, turn))
    roomy = (weighed.withColumn("_most", F.col("source_size") * F.lit(float(most_repeats)))
             .withColumn("_room", F.col("_most") / F.col("_weight"))
             .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
             .withColumn("_weights", F.sum("_weight").over(everything)))
    level = ((F.col("_total") - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
             / (F.col("_weights") - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    levels = roomy.withColumn("_level", level).withColumn("_final", F.max("_level").over(everything))
    return levels.select("source", "source_size",
                         F.least("_most", F.col("_final") * F.col("_weight")).alias("target"))


def in_turn(values: Sequence[float], turn) -> Column:
    """The ``values`` dealt to the rows of a window one after another, repeating."""
    which = (F.row_number().over(turn) - 1) % len(values) + 1
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), which.cast("int"))


def demand_time(done: Column, tilt: Column) -> Column:
    """When in the run (0 to 1) a source has delivered the share ``done`` of its words.

    A source's weight runs in a line from ``1 - tilt`` to ``1 + tilt`` times its
    mean, so by time t it owes the share ``t + tilt * (t * t - t)``; this is the
    inverse.
    """
    ahead = F.lit(1.0) - tilt
    root = F.sqrt(F.greatest(ahead * ahead + 4 * tilt * done, F.lit(0.0)))
    # The form without a difference of near-equal numbers; it also holds for tilt 0.
    return F.when(done <= 0, 0.0).otherwise(2 * done / (ahead + root))


def _decisions(docs: DataFrame, weights: Sequence[float], tilts: Sequence[float], share: float,
               id_col: str, text_col: str, source_col: str) -> DataFrame:
    """One row per different document, with the number of equal rows in ``_rows``."""
    queued = (docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                          word_count(F.col(text_col)).alias("size"),
                          document_key(id_col, text_col).alias("_key"))
              .groupBy("doc_id", "source", "size", "_key").agg(F.count("*").alias("_rows"))
              .withColumn("_words", F.col("size") * F.col("_rows"))
              .withColumn("_range", F.shiftrightunsigned("_key", 64 - RANGE_BITS)))

    ranges = queued.groupBy("source", "_range").agg(F.sum("_words").alias("_range_words"))
    before = (Window.partitionBy("source").orderBy("_range")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select(F.col("source").alias("_source"), F.col("_range").alias("_place"),
                           F.coalesce(F.sum("_range_words").over(before), F.lit(0)).alias("_start"))
    turn = Window.orderBy(F.col("source").isNull(), "source")
    sizes = ranges.groupBy("source").agg(F.sum("_range_words").alias("source_size"))
    targets = source_targets(sizes, weights, share).withColumn("_tilt", in_turn(tilts, turn))
    offsets = starts.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")

    within = (Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (queued.withColumn("_inner", F.coalesce(F.sum("_words").over(within), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("_source"))
                    & (F.col("_range") == F.col("_place")))
              .withColumn("_middle", F.col("_start") + F.col("_inner") + F.col("_words") / 2)
              .withColumn("_pass", F.greatest("source_size", F.lit(1))))
    copies = F.when(F.col("size") > 0, F.greatest(
        F.lit(0), F.ceil((F.col("target") - F.col("_middle")) / F.col("_pass")))).otherwise(0)
    done = lambda k: ((k - 1) * F.col("_pass") + F.col("_middle")) / F.col("target")
    return placed.withColumn("_copies", copies.cast("int")).withColumn(
        "positions", F.when(F.col("_copies") > 0, F.transform(
            F.sequence(F.lit(1), F.col("_copies")), lambda k: demand_time(done(k), F.col("_tilt"))))
        .otherwise(F.array().cast("array<double>")))


def document_key(id_col: str, text_col: str) -> Column:
    """A hash of a document's id and text, which also sets its place in the queue."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2),
                tilts: Sequence[float] = (-0.5, 0.0, 0.5), share: float = 1.5,
                id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often, and when in the run, the mix takes each document.

    Returns one row per document: ``doc_id, source, size`` (words),
    ``source_size``, ``target`` (see :func:`source_targets`), ``taken`` (words
    that the mix takes, repeats counted) and ``positions``, an array with the
    time in the run (0 to 1) of each copy taken.

    A source's documents queue in the order of a hash of their id and text. The
    queue is passed again and again until the target is reached; a copy is taken
    if its middle lies before the target, so a source misses its target by half
    a document at most. Reruns agree. ``tilts``, in turn like ``weights``,
    move a source to the start (below 0) or the end (above 0) of the run.

    Null texts and texts without words have size 0 and are not taken. A null
    source is a source of its own. Rows that are equal in id, source and text
    stand side by side in the queue and share one fate. Other columns are not
    read. An empty table gives an empty result.

    Rows are range-sorted by their first position; documents not taken come last.
    """
    # Written out, for a range sort reads its input twice. It has no texts.
    decided = (_decisions(docs, weights, tilts, share, id_col, text_col, source_col)
               .withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
               .select("doc_id", "source", "size", "source_size", "target",
                       (F.col("size") * F.col("_copies")).alias("taken"), "positions").checkpoint())
    order = [F.get("positions", F.lit(0)).asc_nulls_last(), F.col("doc_id")]
    return decided.repartitionByRange(*order).sortWithinPartitions(*order)


def stored_place() -> Column:
    """The place of a row in a Parquet table that was written in order; it grows along the table.

    Spark reads files in any order, so a table that it reads back has lost its own. But the
    files are numbered by the sorted tasks that wrote them, and rows keep their places in them.
    """
    name = F.col("_metadata.file_name")
    task, part = (F.coalesce(F.regexp_extract(name, pattern, 1).try_cast("long"), F.lit(0).cast("long"))
                  for pattern in (r"^part-(\d+)", r"-c(\d+)\."))
    return F.shiftleft(task, 42) + F.shiftleft(part, 30) + F.col("_metadata.row_index")


def training_order(docs: DataFrame, weights: Sequence[float] = (3, 1, 2),
                   tilts: Sequence[float] = (-0.5, 0.0, 0.5), share: float = 1.5,
                   id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """The rows of the mix itself, all columns kept, sorted by position in the run.

    A document that the mix takes twice comes twice; one that it doesn't take is
    left out. See :func:`mix_sources` for how it decides, and :func:`stored_place` for
    the order of the table once it is written.
    """
    found = _decisions(docs, weights, tilts, share, id_col, text_col, source_col).where(
        "_copies > 0").select(F.col("doc_id").alias("_mix_id"), F.col("source").alias("_mix_source"),
                              F.col("_key").alias("_mix_key"), F.col("positions").alias("_mix_times"))
    return (docs.join(found, F.col(id_col).eqNullSafe(F.col("_mix_id"))
                      & F.col(source_col).eqNullSafe(F.col("_mix_source"))
                      & (document_key(id_col, text_col) == F.col("_mix_key")))
            .withColumn("_mix_time", F.explode("_mix_times"))
            .repartitionByRange("_mix_time").sortWithinPartitions("_mix_time", "_mix_key")
            .select(*[docs[c] for c in docs.columns]))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, at weights 3, 1, 2 and 150% of all words."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "positions")
