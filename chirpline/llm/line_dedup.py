"""Removing lines that recur across many sites.

Cookie notices, menus and licence lines stand on pages of many sites. A line's
spread is the number of different sites that have it. HyperLogLog sketches per
line hash estimate it: they merge in any order and stay small for the commonest
line. Lines whose estimate is too near the threshold to tell get an exact count.

A page that was copied to many sites spreads all its lines without any being
boilerplate. To leave such pages whole, copies can be told by the phrases they share
with an earlier document; then the sketches take only the first document of each page.

Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.llm.hot_keys import join_weighted
from chirpline.sources.tables import read_table

KEY = ["line", "check"]
MIN_SITES = 6  # with fewer, ordinary short sentences begin to go
SKETCH_BITS = 12  # a relative standard error of 1.6%
MARGIN = 0.08  # five standard errors
PHRASE_WORDS = 3
SKETCH_PHRASES, LOOKED_UP = 64, 8
COPY_LIKENESS = 0.5  # two edited copies of a page are less alike than each is to the page


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The lines that at least ``min_sites`` different sites have.

    ``lines`` has a row per line with its hashes ``line, check``, the hash of its
    ``site`` (null if it doesn't count), and the ``id`` and hash ``doc`` of its document.
    The result has the two hashes, ``keeper``, the ``doc`` with the smallest id, and
    ``weight``, the number of rows. Sketches decide, but for lines so near the threshold
    that their error matters.
    """
    first = F.min(F.struct(F.col("id").isNull(), F.col("id"), F.col("doc")))
    spread = (lines.groupBy(*KEY)
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
                   first["doc"].alias("keeper"), F.count("*").alias("weight"))
              .where(F.col("sites") >= min_sites * (1 - MARGIN)).checkpoint())
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    near = spread.where(~sure)
    counted = (join_weighted(lines.where("site is not null").select(*KEY, "site"), near.select(*KEY, "weight"), KEY,
                             lines.count())
               .distinct().groupBy(*KEY).agg(F.count("*").alias("exact")).where(F.col("exact") >= min_sites))
    return spread.where(sure).drop("sites").unionByName(near.drop("sites").join(counted.select(*KEY), KEY))


def _phrase_sketch(text: Column) -> Column:
    """The smallest hashes of a text's phrases: a fair sample, the same for equal phrases."""
    def hashes(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.xxhash64(
            word, *(F.get(words, i + step) for step in range(1, PHRASE_WORDS))))

    # In an array of one, the words are split once and not again for each phrase.
    phrases = F.transform(F.array(F.split(F.trim(text), r"\s+")), hashes)[0]
    return F.slice(F.sort_array(F.array_distinct(phrases)), 1, SKETCH_PHRASES)


def later_copies(texts: DataFrame) -> DataFrame:
    """``doc`` of each text that shares about half of all phrases or more with an earlier one.

    ``texts`` has ``id, doc, text``. Likeness is estimated from samples of SKETCH_PHRASES
    phrases, with a standard error of 6% at one half. A text is held against the first
    texts that have its LOOKED_UP smallest phrases, so a large group costs no more than
    its texts one by one. A copy that shares half of its phrases with an earlier page is
    missed once in 2 to the power LOOKED_UP, one that shares nine tenths practically never.
    """
    place = F.struct(F.col("id").isNull().alias("last"), "id", "doc")
    # Written out before anything is shuffled, so that sketches travel and texts don't.
    sketches = (texts.select("doc", place.alias("place"), _phrase_sketch(F.col("text")).alias("sketch")).checkpoint()
                .dropDuplicates(["doc"]))
    phrases = sketches.select("doc", F.explode(F.slice("sketch", 1, LOOKED_UP)).alias("phrase"), "place")
    firsts = phrases.groupBy("phrase").agg(F.min("place")["doc"].alias("first"), F.count("*").alias("weight"))
    total = LOOKED_UP * texts.count()
    pairs = (join_weighted(phrases.select("doc", "phrase"), firsts, ["phrase"], total)
             .where("doc <> first").select("doc", "first").distinct().checkpoint())
    originals = pairs.groupBy("first").agg(F.count("*").alias("weight")).join(
        sketches.select(F.col("doc").alias("first"), F.col("sketch").alias("other")), "first")
    both = join_weighted(pairs.join(sketches.select("doc", "sketch"), "doc"), originals, ["first"], total)
    sample = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH_PHRASES)
    shared = F.array_intersect(sample, F.array_intersect("sketch", "other"))
    return both.where(F.size(shared) >= COPY_LIKENESS * F.size(sample)).select("doc").distinct()


def dedup_lines(docs: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id", text_col: str = "text",
                site_col: str = "source", keep_copied_pages: bool = False,
                removed_col: str = "lines_removed") -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites have, but for one copy.

    The document with the smallest id (null last) keeps such a line, so the text
    of a page that was copied to many sites is still there once. Lines are equal
    if they are so without the spaces around them; blank lines always stay.

    With ``keep_copied_pages``, copies of a page, edited ones too, count as one
    document on one site. They lose their boilerplate only, so a search for near
    copies still finds them. See :func:`later_copies` for what counts as a copy; a line
    that only later copies have counts as on no site.

    All rows and columns stay; ``text_col`` has the lines that are left, and
    ``removed_col`` tells how many went (a column already so named is
    replaced). Null texts stay null. A null site counts as one site. Equal rows
    are treated alike. An empty table gives an empty result.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    lines = (docs.select(F.col(id_col).alias("id"), key.alias("doc"),
                         F.xxhash64(F.col(site_col)).alias("site"), F.explode(_lines(F.col(text_col))).alias("text"))
             .where(F.trim("text") != "")
             # Two hashes, for 64 bits are few when all lines of a large corpus meet.
             .select("id", "doc", "site", _line_hash(F.col("text")).alias("line"),
                     F.hash(F.trim("text")).alias("check"))
             .checkpoint())
    counting = lines
    if keep_copied_pages:
        texts = docs.select(F.col(id_col).alias("id"), key.alias("doc"), F.col(text_col).alias("text"))
        copies = later_copies(texts).withColumn("copy", F.lit(True))
        counting = lines.join(copies, "doc", "left").withColumn(
            "site", F.when(F.col("copy").isNull(), F.col("site"))).drop("copy").checkpoint()
    spread = spread_lines(counting, min_sites).checkpoint()
    removed = (join_weighted(lines.select("doc", *KEY), spread, KEY, lines.count()).where("doc <> keeper")
               .groupBy("doc").agg(F.collect_set("line").alias("_removed")))
    kept = F.filter(_lines(F.col(text_col)), lambda line: ~F.array_contains("_removed", _line_hash(line)))
    before = F.size(_lines(F.col(text_col)))
    return (docs.withColumn("_doc", key).join(removed.withColumnRenamed("doc", "_doc"), "_doc", "left")
            .withColumn("_kept", F.when(F.col("_removed").isNotNull(), kept))
            .withColumn(removed_col, F.when(F.col("_kept").isNull(), 0).otherwise(before - F.size("_kept")))
            .withColumn(text_col, F.when(F.col("_kept").isNull(), F.col(text_col))
                        .otherwise(F.array_join("_kept", "\n")))
            .drop("_doc", "_removed", "_kept"))


def documents_without_spread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that six or more sources have."""
    return dedup_lines(read_table(spark, data_dir, "documents"), keep_copied_pages=True).select(
        "doc_id", "source", "lines_removed", "text")
