"""A quality classifier: a factorisation machine over words and structure.

A text becomes a few hundred features: its hashed words, and what kind of text it
is by length, repetition and use of characters. The machine gives every feature a
weight and a short vector; the product of two vectors is the weight of seeing both
features together. The sum over all pairs takes linear time, since it is half of
the square of the summed vectors less the sum of their squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chirpline.llm.words import hash_words
from chirpline.session import ship_package
from chirpline.sources.tables import read_table

WORD_BITS = 13
BINS = 24
SAMPLE_ROWS = 8000  # labelled texts that the machine learns from, at most
FACTORS, STEPS, BATCH, RATE, DECAY = 8, 800, 128, 0.02, 1e-4
TEXTS_AT_ONCE = 512
THRESHOLD = 0.7
_BYTES = np.arange(256)
# Kinds of bytes whose share tells about a text's structure.
_KINDS = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), np.isin(_BYTES, list(b".,;:")),
    np.isin(_BYTES, list(b"!?")), np.isin(_BYTES, list(b"#$%&*+/<=>@\\^_`{|}~[]()\"'-")), _BYTES == 10,
    _BYTES >= 128]).T.astype(np.float64)
N_STATS = _KINDS.shape[1] + 6
SIZE = (1 << WORD_BITS) + N_STATS * BINS


@dataclass
class Features:
    """Sparse rows: text i has the entries ``bounds[i]`` to ``bounds[i + 1]``."""
    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray


def _share_bins(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Bins of a share, two to each halving: 0 for a share of 1, the last for none."""
    share = part / np.maximum(whole, 1)
    return np.clip(np.floor(-2 * np.log2(np.maximum(share, 2.0 ** -12))), 0, BINS - 1)


def text_features(texts: pa.Array) -> Features:
    """Features of whole texts: hashed words (together of length 1) and binned statistics."""
    words = hash_words(texts, lower=True)
    n = len(texts)
    counts = np.diff(words.bounds)
    owner = np.repeat(np.arange(n), counts)
    pairs, times = np.unique(owner << WORD_BITS | (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                             return_counts=True)
    rows, value = pairs >> WORD_BITS, np.log1p(times)
    value /= np.sqrt(np.bincount(rows, value ** 2, n))[rows]

    ends = words.offsets
    bytes_of = np.array([np.bincount(words.data[a:b - 1], minlength=256)
                         for a, b in zip(ends[:-1], ends[1:])]).reshape(n, 256)
    kinds, size = bytes_of @ _KINDS, bytes_of.sum(axis=1)
    again = np.zeros((2, n))
    for gap in (1, 2):
        same = (words.hashes[gap:] == words.hashes[:-gap]) & (owner[gap:] == owner[:-gap])
        again[gap - 1] = np.bincount(owner[gap:][same], minlength=n)
    stats = np.stack([
        *(_share_bins(kind, size) for kind in kinds.T), *(_share_bins(a, counts) for a in again),
        _share_bins(np.bincount(rows, minlength=n), np.minimum(counts, 1 << WORD_BITS)),
        np.minimum(np.log2(counts + 1), BINS - 1), np.minimum(np.log2(size + 1), BINS - 1),
        np.minimum(size / np.maximum(counts, 1), BINS - 1)], axis=1).astype(np.int64)
    stats += (1 << WORD_BITS) + np.arange(N_STATS) * BINS

    order = np.argsort(np.concatenate([rows, np.repeat(np.arange(n), N_STATS)]), kind="stable")
    return Features(
        np.concatenate([pairs & ((1 << WORD_BITS) - 1), stats.ravel()])[order].astype(np.int32),
        np.concatenate([value, np.full(n * N_STATS, 0.5)])[order].astype(np.float32),
        np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n) + N_STATS)]))


@dataclass
class FactorisationMachine:
    """``bias``, one weight per feature, and one vector per feature."""
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def sums(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """The margin of each row, and its summed vectors. Every row has features."""
        first = x.bounds[:-1]
        scaled = self.factors[x.index] * x.value[:, None]
        total = np.add.reduceat(scaled, first)
        pairs = (total ** 2 - np.add.reduceat(scaled ** 2, first)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[x.index] * x.value, first) + pairs, total

    def score(self, x: Features) -> np.ndarray:
        """The probability of label 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self.sums(x)[0].astype(np.float64), -40, 40)))


def fit(x: Features, labels: np.ndarray, seed: int = 11) -> FactorisationMachine:
    """Minimise the logistic loss in about ``STEPS`` small batches with Adam's step sizes."""
    epochs = int(np.clip(STEPS * BATCH / len(labels), 5, 40))
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99)
    weights = np.zeros((SIZE, FACTORS + 1), np.float32)  # the last column has the linear weights
    weights[:, :FACTORS] = rng.normal(0, 0.05, (SIZE, FACTORS))
    machine = FactorisationMachine(float(np.log(share / (1 - share))), weights[:, FACTORS], weights[:, :FACTORS])
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
    lengths = np.diff(x.bounds)
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            chosen, step = order[at:at + BATCH], step + 1
            bounds = np.concatenate([[0], np.cumsum(lengths[chosen])])
            take = np.arange(bounds[-1]) + np.repeat(x.bounds[chosen] - bounds[:-1], lengths[chosen])
            batch = Features(x.index[take], x.value[take], bounds)
            margin, total = machine.sums(batch)
            error = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - labels[chosen]) / len(chosen)
            each = np.repeat(error, lengths[chosen]) * batch.value
            used, place = np.unique(batch.index, return_inverse=True)
            slope = np.zeros((len(used), FACTORS + 1), np.float32)
            vectors = np.repeat(total, lengths[chosen], axis=0) - machine.factors[batch.index] * batch.value[:, None]
            np.add.at(slope, place, np.concatenate([vectors, np.ones((len(take), 1), np.float32)], axis=1)
                      * each[:, None].astype(np.float32))
            slope += DECAY * weights[used]
            mean[used] = 0.9 * mean[used] + 0.1 * slope
            square[used] = 0.99 * square[used] + 0.01 * slope ** 2
            weights[used] -= (rate * (mean[used] / (1 - 0.9 ** step))
                              / (np.sqrt(square[used] / (1 - 0.99 ** step)) + 1e-8))
            machine.bias -= rate * float(error.sum())
    return machine


def _slices(batch: pa.RecordBatch):
    for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
        yield batch.slice(at, TEXTS_AT_ONCE)


def train_classifier(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                     text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Learn ``label_col`` (0 or 1) of ``labels`` from the texts of ``docs`` with the same id.

    At most about ``sample_rows`` labelled documents are used, chosen by a hash of
    their id; only those labels are broadcast, and only their features meet in
    the one task that fits. Rows without a label, id or document are left out.
    Without any labels, every text scores 0.5.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).where(
        "_id is not null and _label in (0, 1)").dropDuplicates(["_id"])
    share = min(1.0, sample_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def extract(batches):
        for whole in batches:
            for batch in _slices(whole):
                x = text_features(batch.column(2))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.ListArray.from_arrays(x.bounds.astype(np.int32), x.index),
                     pa.ListArray.from_arrays(x.bounds.astype(np.int32), x.value)],
                    names=["id", "label", "index", "value"])

    def learn(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("id", "ascending")])
        index, value = (sample.column(c).combine_chunks() for c in ("index", "value"))
        bounds = np.concatenate([[0], np.cumsum(index.value_lengths().to_numpy())])
        x = Features(index.flatten().to_numpy(), value.flatten().to_numpy(), bounds)
        machine = fit(x, sample.column("label").to_numpy())
        return pa.table({"bias": [machine.bias], "weights": [np.ascontiguousarray(machine.weights).tobytes()],
                         "factors": [np.ascontiguousarray(machine.factors).tobytes()]})

    ship_package(docs.sparkSession)
    labelled = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select(
        F.col("_id").cast("long"), "_label", F.col(text_col).cast("string"))
    learnt = (labelled.mapInArrow(extract, "id long, label int, index array<int>, value array<float>")
              .groupBy().applyInArrow(learn, "bias double, weights binary, factors binary").collect())
    if not learnt:
        return FactorisationMachine(0.0, np.zeros(SIZE, np.float32), np.zeros((SIZE, FACTORS), np.float32))
    return FactorisationMachine(learnt[0]["bias"], np.frombuffer(learnt[0]["weights"], np.float32),
                                np.frombuffer(learnt[0]["factors"], np.float32).reshape(SIZE, FACTORS))


def quality_score(machine: FactorisationMachine):
    """A function of a text column: how likely each whole text has label 1, from 0 to 1."""
    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        parts = [machine.score(text_features(pa.array(texts[at:at + TEXTS_AT_ONCE], pa.string())))
                 for at in range(0, len(texts), TEXTS_AT_ONCE)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)
    return score


def with_scores(docs: DataFrame, machine: FactorisationMachine, text_col: str = "text",
                out_col: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text in ``out_col``.

    Only the text is read. A null text counts as empty, and the empty text has a
    score too. All rows and columns stay; a column already named
    ``out_col`` is replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(out_col, quality_score(machine)(F.col(text_col).cast("string")))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fixed quarter by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_quality(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """The classifier of ``labels.quality``, learnt without the held-out quarter."""
    return train_classifier(docs, labels.where(~held_out(F.col("doc_id"))), "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; 0.7 and above counts as good."""
    docs = read_table(spark, data_dir, "documents")
    machine = train_on_quality(docs, read_table(spark, data_dir, "labels"))
    return with_scores(docs.select("doc_id", "text"), machine).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
