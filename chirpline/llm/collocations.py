"""Phrase collocations: word sequences that recur far more often than their parts suggest.

Every word of a text starts a suffix: the next few words up to a punctuation mark.
Sorted suffixes stand side by side when they begin alike, so the sizes of the groups
are the counts of all phrases at once:

1. One pass counts words, and neighbouring pairs in a table of fixed size. A phrase is
   never more frequent than a pair in it, so suffixes end before the first rare pair.
2. Suffixes are routed by their leading words. Those that begin with a hot pair go on
   by the words after it, so no pair has to fit into one task.
3. Each task sorts its suffixes with a multikey three-way quicksort. Equal partitions
   give the counts, and a partition that is too small to hold a frequent phrase is
   abandoned as it is.
4. Phrases meet the counts of their parts in joins, which score them.
"""

from __future__ import annotations

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpline.llm.words import hash_words, mixed
from chirpline.session import ship_package
from chirpline.sources.tables import read_table

LEAST, LONGEST, TOP = 30, 4, 2000
PART_BYTES = 64 << 20  # text whose suffixes meet in one group
PAIR_BITS = 27  # size of the table that tells frequent pairs: 16 MB
TEXTS_AT_ONCE = 1024
UNKNOWN = "und"

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_GAP = _BREAK.copy()
_GAP[[9, 32]] = True
_OBSERVED = "part int, lang string, codes binary, counts binary, words binary"
_COUNTED = "lang string, code long, word string, n long, place int, frequent binary, hot binary"


class Sequence(NamedTuple):
    """The words of some texts in order; ``piece`` differs where no phrase goes on."""
    codes: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    data: np.ndarray


def word_sequence(texts: pa.Array, langs: list[str]) -> Sequence:
    """Words with A-Z in lower case. Their codes differ between languages."""
    words = hash_words(texts, lower=True, gaps=_GAP)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    salts = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    codes = mixed(words.hashes + np.array([salts[lang] for lang in langs], np.uint64)[text])
    piece = np.searchsorted(np.flatnonzero(_BREAK[words.data]), words.starts) + text
    return Sequence(np.maximum(codes, np.uint64(1)), piece, text, words.starts, words.data)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """32 bits for each pair of neighbouring words."""
    return (mixed(first + mixed(second)) >> np.uint64(32)).astype(np.uint32)


def _slices(batches):
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            langs = batch.column(0).to_pylist()
            yield langs, word_sequence(batch.column(1), langs)


def _observe(bits: int):
    """Words and pairs of each slice of texts with their counts, dealt to ``1 << bits`` parts each.

    Parts of pairs are ranges of their hash; those of words are numbered from -1 down.
    """
    def observe(batches):
        for langs, seq in _slices(batches):
            rows = []
            same = seq.piece[1:] == seq.piece[:-1]
            pairs, counts = np.unique(pair_hash(seq.codes[:-1][same], seq.codes[1:][same]), return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(1 << bits, dtype=np.uint64) << np.uint64(32 - bits))
            for part, (a, b) in enumerate(zip(cuts.tolist(), [*cuts[1:].tolist(), len(pairs)])):
                if b > a:
                    rows.append((part, None, pairs[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes(), None))
            codes, first, counts = np.unique(seq.codes, return_index=True, return_counts=True)
            starts = seq.starts[first]
            gaps = np.append(np.flatnonzero(_GAP[seq.data]), len(seq.data))
            ends, raw = gaps[np.searchsorted(gaps, starts)], seq.data.tobytes().lower()
            names, lang_names = np.unique(np.array(langs, object).astype(str), return_inverse=True)
            lang = lang_names[seq.text[first]]
            part = (codes & np.uint64((1 << bits) - 1)).astype(np.int64)
            group = part * len(names) + lang
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
            for a, b in zip(cuts, np.append(cuts[1:], len(order))):
                own = order[a:b]
                words = b"\n".join([raw[s:e] for s, e in zip(starts[own].tolist(), ends[own].tolist())])
                rows.append((-1 - int(part[own[0]]), str(names[lang[own[0]]]), codes[own].tobytes(),
                             counts[own].astype(np.uint32).tobytes(), words))
            if rows:
                types = (pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["part", "lang", "codes", "counts", "words"])
    return observe


def _totals(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes, where each is first, and its summed counts."""
    distinct, first, place = np.unique(codes, return_index=True, return_inverse=True)
    return distinct, first, np.bincount(place, counts, len(distinct)).astype(np.int64)


def _count(bits: int, least: int, hot_from: int):
    """Frequent words and the number of all by language, or this part of the table of pairs."""
    def count(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        counts = np.concatenate([np.frombuffer(v.as_py(), np.uint32) for v in table.column("counts")])
        rows = []
        if part >= 0:
            pairs, _, totals = _totals(
                np.concatenate([np.frombuffer(v.as_py(), np.uint32) for v in table.column("codes")]), counts)
            marks = np.zeros(1 << PAIR_BITS - bits, bool)
            marks[(pairs[totals >= least] >> np.uint32(32 - PAIR_BITS)) & np.uint32(len(marks) - 1)] = True
            rows.append((None, None, None, None, part, np.packbits(marks, bitorder="little").tobytes(),
                         pairs[totals >= hot_from].tobytes()))
        else:
            langs = table.column("lang").to_pylist()
            sizes = [len(v.as_py()) // 8 for v in table.column("codes")]
            owner = np.repeat(np.arange(len(langs)), sizes)
            begins = np.cumsum([0, *sizes])
            codes, first, totals = _totals(
                np.concatenate([np.frombuffer(v.as_py(), np.uint64) for v in table.column("codes")]), counts)
            for lang in set(langs):
                own = np.array([name == lang for name in langs])[owner]
                rows.append((lang, None, None, int(counts[own].sum(dtype=np.int64)), None, None, None))
            kept = np.flatnonzero(totals >= least)
            kept, row, words = kept[np.argsort(first[kept])], -1, []
            for code, at, total in zip(codes[kept].view(np.int64).tolist(), first[kept].tolist(), totals[kept].tolist()):
                if owner[at] != row:
                    row = owner[at]
                    words = table.column("words")[int(row)].as_py().split(b"\n")
                rows.append((langs[row], code, words[at - begins[row]].decode("utf-8", "replace"), total, None, None, None))
        types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                        names=[f.split()[0] for f in _COUNTED.split(", ")])
    return count


def _route(frequent: np.ndarray, hot: np.ndarray, parts: int):
    """Suffixes of frequent pairs, equal ones of a slice counted together, by their leading words.

    ``level`` tells how many of the first two pairs are hot, and with it which phrases of
    a suffix are counted in several parts.
    """
    def route(batches):
        for _, seq in _slices(batches):
            codes = np.concatenate([seq.codes, np.zeros(LONGEST, np.uint64)])
            pairs = pair_hash(codes[:-1], codes[1:])
            goes_on = np.zeros(len(pairs), bool)
            goes_on[:len(seq.codes) - 1] = seq.piece[1:] == seq.piece[:-1]
            spot = pairs >> np.uint32(32 - PAIR_BITS)
            goes_on &= (frequent[spot >> np.uint32(3)] >> (spot & np.uint32(7)).astype(np.uint8) & 1).astype(bool)
            start = np.flatnonzero(goes_on)
            suffix, alive = [codes[start], codes[start + 1]], np.ones(len(start), bool)
            for step in range(2, LONGEST):
                alive = alive & goes_on[start + step - 1]
                suffix.append(np.where(alive, codes[start + step], 0).astype(np.uint64))
            name = np.zeros(len(start), np.uint64)
            for word in suffix:
                name = mixed(name + word)
            _, first, counts = np.unique(name, return_index=True, return_counts=True)
            suffix, start = [word[first] for word in suffix], start[first]
            level = np.isin(pairs[start], hot).astype(np.int8)
            level += level & (np.isin(pairs[start + 1], hot) & (suffix[2] > 0))
            key = mixed(suffix[0] + mixed(suffix[1]))
            for step, word in enumerate(suffix[2:], 1):
                key = np.where(level >= step, mixed(key + word), key)
            part = (key % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
            rows = []
            for a, b in zip(cuts, np.append(cuts[1:], len(order))):
                own = order[a:b]
                rows.append((int(part[own[0]]), np.stack([word[own] for word in suffix]).tobytes(),
                             counts[own].astype(np.uint32).tobytes(), level[own].tobytes()))
            if rows:
                types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["part", "words", "counts", "levels"])
    return route


def sort_suffixes(words: list[np.ndarray], counts: np.ndarray, least: tuple[int, ...]) -> list[tuple[int, int, int]]:
    """Multikey three-way quicksort of pointers to suffixes; finds the phrases they begin with.

    ``words`` holds the first words of all suffixes, the second ones and so on, 0 after
    the end. Yields ``(suffix, length, count)`` for each phrase of two words or more that
    occurs at least ``least[length - 1]`` times. A partition with fewer is abandoned.
    """
    found, open_ = [], [(np.arange(len(counts)), 0)]
    while open_:
        pointers, depth = open_.pop()
        if not len(pointers) or counts[pointers].sum() < least[depth]:
            continue
        keys = words[depth][pointers]
        pivot = keys[len(keys) // 2]  # codes are hashes, so any one is as good as random
        equal = pointers[keys == pivot]
        if len(equal) < len(pointers):
            open_ += [(pointers[keys < pivot], depth), (pointers[keys > pivot], depth)]
        count = int(counts[equal].sum())
        if pivot and count >= least[depth]:
            if depth:
                found.append((int(equal[0]), depth + 1, count))
            if depth + 1 < len(words):
                open_.append((equal, depth + 1))
    return found


def _sort(least: int):
    def sort(table: pa.Table) -> pa.Table:
        counts, levels = (np.concatenate([np.frombuffer(v.as_py(), t) for v in table.column(c)])
                          for c, t in (("counts", np.uint32), ("levels", np.int8)))
        words = np.concatenate([np.frombuffer(v.as_py(), np.uint64).reshape(LONGEST, -1)
                                for v in table.column("words")], axis=1)
        phrases, totals = [], []
        for level in range(3):
            own = words[:, levels == level]
            # What a hot pair begins is in other parts too, so there any count matters.
            enough = tuple(1 if level and depth <= level else least for depth in range(LONGEST))
            for suffix, length, count in sort_suffixes(list(own), counts[levels == level].astype(np.int64), enough):
                phrases.append(own[:length, suffix].astype(np.int64))
                totals.append(count)
        return pa.table({"phrase": pa.array(phrases, pa.list_(pa.int64())), "a": pa.array(totals, pa.int64())})
    return sort


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrase, a, l, r, score`` for phrases that no longer one accounts for."""
    counts = phrases.unionByName(words.select(F.array("code").alias("phrase"), F.col("n").alias("a")))
    cut = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
    parts = (cut.withColumn("left", F.slice("phrase", F.lit(1), F.col("cut")))
             .withColumn("right", F.slice("phrase", F.col("cut") + 1, F.size("phrase")))
             .join(counts.select(F.col("phrase").alias("left"), F.col("a").alias("l")), "left")
             .join(counts.select(F.col("phrase").alias("right"), F.col("a").alias("r")), "right"))
    # Whole numbers of 38 digits; their division leaves no rounding.
    score = F.expr("(2000000 * cast(a as decimal(28,0))) div (cast(l as decimal(28,0)) + r)")
    best = (parts.withColumn("score", score).groupBy("phrase", "a")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("phrase", "a", "best.*"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("phrase") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("phrase") - size + 1), lambda at: F.slice("phrase", at, size))))
    longer = (phrases.where(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), "a")
              .groupBy("phrase").agg(F.max("a").alias("longer")))
    big = lambda name: F.col(name).cast("decimal(28,0)")
    return best.join(longer, "phrase", "left").where(
        F.col("longer").isNull() | (100 * big("longer") < 80 * big("a"))).drop("longer", "cut")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The best phrases of two to four words in each language.

    Returns ``lang, rank, phrase, a, l, r, n, score``. ``a`` counts the phrase, ``l`` and
    ``r`` its two parts at the cut that scores lowest (the first of equals), ``n`` all
    words of the language; ``score`` is 2,000,000 times a / (l + r), rounded down. A
    phrase needs ``least`` occurrences, and is left out if a longer one that contains it
    has at least 80% of them. The ``top`` ones of each language return, by score, then
    ``a``, then the phrase itself.

    Words end at spaces and tabs, phrases at line ends and ``. , ; : ! ?`` as well; A-Z
    count as lower case. Null texts count as empty, a null language as ``und``, repeated
    rows as often as they come. Other columns are not read. An empty table gives an
    empty result. All counts are exact and over all texts.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(64, size // PART_BYTES)
    bits = min(20, (parts - 1).bit_length())
    # A pair takes at least two bytes of text, so no more than 1 << 14 of them can be hot.
    hot_from = max(least, size >> 15)
    counted = (texts.mapInArrow(_observe(bits), _OBSERVED).groupBy("part")
               .applyInArrow(_count(bits, least, hot_from), _COUNTED).checkpoint())
    # 16 MB at any size of the corpus.
    frequent = np.zeros(1 << PAIR_BITS - 3, np.uint8)
    hot, width = [np.zeros(0, np.uint32)], len(frequent) >> bits
    for row in counted.where("place is not null").select("place", "frequent", "hot").toLocalIterator():
        frequent[row["place"] * width:(row["place"] + 1) * width] = np.frombuffer(row["frequent"], np.uint8)
        hot.append(np.frombuffer(row["hot"], np.uint32))
    words = counted.where("code is not null").select("lang", "code", "word", "n")
    sizes = counted.where("code is null and lang is not null").groupBy("lang").agg(F.sum("n").alias("n"))

    phrases = (texts.mapInArrow(_route(frequent, np.concatenate(hot), parts),
                                "part int, words binary, counts binary, levels binary")
               .groupBy("part").applyInArrow(_sort(least), "phrase array<long>, a long")
               .groupBy("phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least).checkpoint())
    order = [F.desc("score"), F.desc("a")]
    by_lang = Window.partitionBy("lang")
    best = (_scored(phrases, words)
            .join(words.select("lang", F.col("code").alias("first")), F.col("phrase")[0] == F.col("first"))
            .withColumn("place", F.rank().over(by_lang.orderBy(*order))).where(F.col("place") <= top))
    # Only now, with little left, do the words themselves come in; they settle ties.
    spelt = (best.select("phrase", F.posexplode("phrase").alias("at", "code")).join(words.select("code", "word"), "code")
             .groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("words")))
    return (best.join(spelt, "phrase").withColumn("phrase", F.array_join("words", " "))
            .withColumn("rank", F.row_number().over(by_lang.orderBy(*order, "phrase")).cast("long"))
            .where(F.col("rank") <= top).join(F.broadcast(sizes), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
