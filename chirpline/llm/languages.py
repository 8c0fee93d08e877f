"""Language identification by bit-sliced Bloom filters over byte n-grams.

Every language has a Bloom filter of the n-grams that are typical of it. The filters
lie across each other: a row of the table holds one bit per language, so the rows that
an n-gram hashes to, ANDed, name all languages that contain it. What each language
counts over a whole text, less the hits that its filter gives by chance, decides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.llm.quality import held_out
from chirpline.llm.words import mixed
from chirpline.session import ship_package
from chirpline.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_TEXTS = 2000  # different texts, about, that each language is learnt from
GRAM_BYTES, GRAMS = 4, 20_000  # n-grams that a filter holds at most, the commonest first
TYPICAL = 0.25  # an n-gram belongs to a language that has it this often, compared to where it is commonest
ROW_BITS, PROBES = 18, 3
WINDOWS_AT_ONCE, TEXTS_AT_ONCE = 1 << 20, 256

_SPACE = 32
_PLAIN = np.full(256, _SPACE, np.uint8)  # letters stay, all other ASCII counts as white space
_PLAIN[97:123], _PLAIN[128:] = np.arange(97, 123), np.arange(128, 256)


class Filters(NamedTuple):
    """Languages in order, and for each row of the table a bit per language."""
    languages: list[str]
    rows: np.ndarray  # (1 << ROW_BITS, words of 64 languages)
    by_chance: np.ndarray  # share of foreign n-grams that each language's filter lets through


def _probes(grams: np.ndarray) -> list[np.ndarray]:
    hashes = mixed(grams.astype(np.uint64))
    return [(hashes >> np.uint64(ROW_BITS * i)).astype(np.int64) & ((1 << ROW_BITS) - 1) for i in range(PROBES)]


def build_filters(grams: dict[str, np.ndarray]) -> Filters:
    """The table for the n-grams (32-bit numbers) of each language."""
    languages = sorted(grams)
    rows = np.zeros((1 << ROW_BITS, -(-len(languages) // 64)), np.uint64)
    fill = np.zeros(len(languages))
    for i, language in enumerate(languages):
        places = np.unique(np.concatenate(_probes(grams[language])))
        rows[places, i // 64] |= np.uint64(1 << i % 64)
        fill[i] = len(places) / len(rows)
    return Filters(languages, rows, fill ** PROBES)


def text_grams(texts: pa.Array):
    """Yield ``(text, gram)`` arrays that together hold every n-gram of all ``texts``, in order.

    Texts are in lower case, between spaces, and runs of spaces count as one. Long
    texts come in several parts, so memory doesn't grow with them.
    """
    plain = pc.cast(pc.utf8_lower(pc.fill_null(texts, "")), pa.large_binary())
    blank = lambda n: pa.scalar(b" " * n, pa.large_binary())
    joined = pc.binary_join_element_wise(blank(1), plain, blank(GRAM_BYTES - 2), blank(0))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)
    for at in range(int(offsets[0]), int(offsets[-1]) - GRAM_BYTES + 1, WINDOWS_AT_ONCE):
        part = _PLAIN[data[at:min(at + WINDOWS_AT_ONCE + GRAM_BYTES - 1, int(offsets[-1]))]]
        size = len(part) - GRAM_BYTES + 1
        letter = part != _SPACE
        places = np.flatnonzero(letter[:size] | letter[1:size + 1])
        owner = np.searchsorted(offsets, places + at, "right") - 1
        inside = places + at + GRAM_BYTES <= offsets[owner + 1]
        places, owner = places[inside], owner[inside]
        gram = np.zeros(len(places), np.uint32)
        for step in range(GRAM_BYTES):
            gram |= part[places + step].astype(np.uint32) << np.uint32(8 * step)
        yield owner, gram


def language_shares(texts: pa.Array, filters: Filters) -> np.ndarray:
    """For each text and language, the share of n-grams that the language contains.

    The share is corrected for chance hits: foreign n-grams alone give 0.
    """
    hits, total = np.zeros((len(texts), len(filters.languages))), np.zeros(len(texts))
    for owner, gram in text_grams(texts):
        total += np.bincount(owner, minlength=len(texts))
        if not len(owner):
            continue
        first, second, third = _probes(gram)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        for word in range(filters.rows.shape[1]):
            rows = filters.rows[:, word]
            found = rows[first] & rows[second] & rows[third]
            for i in range(64 * word, min(64 * word + 64, len(filters.languages))):
                bits = (found >> np.uint64(i % 64)).astype(np.uint8) & np.uint8(1)
                hits[owner[starts], i] += np.add.reduceat(bits, starts, dtype=np.int64)
    shares = hits / np.maximum(total, 1)[:, None]
    return np.clip((shares - filters.by_chance) / (1 - filters.by_chance), 0, 1)


def _counted(batches):
    """How many texts of each language have each n-gram, per slice of texts."""
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            languages, place = np.unique(np.array(batch.column(0).to_pylist(), object).astype(str), return_inverse=True)
            seen = np.unique(np.concatenate([owner.astype(np.uint64) << np.uint64(32) | gram for owner, gram
                                             in text_grams(batch.column(1))] or [np.zeros(0, np.uint64)]))
            gram, lang = seen & np.uint64(0xFFFFFFFF), place[(seen >> np.uint64(32)).astype(np.int64)]
            pairs, counts = np.unique(lang.astype(np.uint64) << np.uint64(32) | gram, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages[(pairs >> np.uint64(32)).astype(np.int64)], pa.string()),
                 pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts, pa.int64())],
                names=["lang", "gram", "texts"])


def train_filters(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  sample_texts: int = SAMPLE_TEXTS) -> Filters:
    """Learn the typical n-grams of every value of ``lang_col``.

    About ``sample_texts`` different texts of each language are used, chosen by a
    hash of the text, so copies of a text weigh no more than one and the result has
    a fixed size. Rows without a language or text are left out.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"),
                           F.xxhash64(F.col(text_col)).alias("key")).where("lang is not null and text is not null")
    # One row per language.
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("n"))
    chance = F.pmod("key", F.lit(1 << 20)) / float(1 << 20)
    texts = (rows.join(F.broadcast(sizes), "lang").where(chance < F.lit(float(sample_texts)) / F.col("n"))
             .groupBy("lang", "key").agg(F.first("text").alias("text"), F.first("n").alias("n"))
             .select("lang", "text"))
    counts = (texts.mapInArrow(_counted, "lang string, gram long, texts long")
              .groupBy("lang", "gram").agg(F.sum("texts").alias("texts")))
    grams: dict[str, np.ndarray] = {r["lang"]: np.zeros(0, np.int64) for r in sizes.select("lang").collect()}
    chosen = counts.join(F.broadcast(sizes), "lang").select(
        "lang", "gram", (F.col("texts") / F.least("n", F.lit(float(sample_texts)))).alias("share"))
    typical = chosen.groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("lang", "share")).alias("all"))
    kept = (typical.select("gram", "most", F.explode("all").alias("of")).where(F.col("of.share") >= TYPICAL * F.col("most"))
            .groupBy("of.lang").agg(F.slice(F.sort_array(F.collect_list(F.struct(
                (-F.col("of.share")).alias("rank"), "gram"))), 1, GRAMS)["gram"].alias("grams")))
    for row in kept.collect():
        grams[row["lang"]] = np.array(row["grams"], np.int64)
    return build_filters(grams)


def identify_languages(docs: DataFrame, filters: Filters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score``: the language of each whole text.

    ``score`` is the share of the text's n-grams that the language contains, from 0 to
    1, corrected for chance. Of equal languages the first by code point is taken, so a
    text in none of them gets a language with a score near 0. Null texts and texts
    without a letter are ``und`` with score 0, and so is everything if no language was
    learnt. Repeated rows each give a row; other columns are not read. An empty table
    gives an empty result.
    """
    names = np.array([*filters.languages, UNKNOWN], object)

    def decide(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                best, score = np.full(batch.num_rows, len(filters.languages)), np.zeros(batch.num_rows)
                if filters.languages:
                    shares = language_shares(batch.column(1), filters)
                    known = batch.column(2).to_numpy(zero_copy_only=False)
                    best = np.where(known, shares.argmax(axis=1), len(filters.languages))
                    score = np.where(known, shares.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                    names=["doc_id", "lang_pred", "score"])

    ship_package(docs.sparkSession)
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long"), text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False))).mapInArrow(
        decide, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt without the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    filters = train_filters(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, filters).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
