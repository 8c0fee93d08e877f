"""Nearest neighbours of many query vectors by a block matrix join.

Vectors are rounded to 8 bits a number, each with the error that this makes. Blocks of
queries meet blocks of candidates in this short form: an 8-bit matrix product gives every
distance with a bound on its error, which rules out most pairs. Only the pairs left by
all blocks together get their full vectors, and heaps merge the exact distances. The
result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpline.session import ship_package
from chirpline.sources.tables import read_table

CANDIDATE_BLOCK, QUERY_BLOCK, TILE = 4096, 1024, 1024
CODED_SCHEMA = "id long, length int, same long, same_too int, codes binary, step double, error double"
PAIR_SCHEMA = "query_id long, vec_id long, low double, high double"


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, and for each vector the step between them and its rounding error."""
    steps = np.abs(vectors).max(axis=1) / 127
    steps[steps == 0] = 1  # so small that the division gave 0
    codes = np.rint(vectors / steps[:, None]).clip(-127, 127).astype(np.int8)
    return codes, steps, np.sqrt(((vectors - codes * steps[:, None]) ** 2).sum(axis=1))


def rough_distances(queries, candidates) -> tuple[np.ndarray, np.ndarray]:
    """Distances between quantised vectors and how far off each may be at most.

    By the triangle inequality, replacing both vectors changes their distance by
    no more than the sum of their rounding errors.
    """
    (a, a_step, a_error), (b, b_step, b_error) = queries, candidates
    # A float32 product of 8-bit numbers is exact below 2 to the 24, that is up to 1,040 dimensions.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    product = (a.astype(kind) @ b.astype(kind).T).astype(np.float64) * a_step[:, None] * b_step[None, :]
    squares = [(x.astype(np.float64) ** 2).sum(axis=1) * s * s for x, s in ((a, a_step), (b, b_step))]
    distances = np.sqrt(np.maximum(squares[0][:, None] + squares[1][None, :] - 2 * product, 0))
    # A little more for the rounding of these sums themselves.
    slack = 1e-6 * (np.sqrt(squares[0])[:, None] + np.sqrt(squares[1])[None, :])
    return distances, a_error[:, None] + b_error[None, :] + slack


def possible_pairs(query_ids: np.ndarray, queries, ids: np.ndarray, candidates, k: int):
    """Pairs that may be among each query's ``k`` nearest, as ``query, candidate, low, high``.

    The first two are places; the distance lies between the others. A query's own id is
    no candidate.
    """
    best, found = np.full((len(query_ids), k), np.inf), []
    for at in range(0, len(ids), TILE):
        tile = slice(at, at + TILE)
        distances, error = rough_distances(queries, tuple(part[tile] for part in candidates))
        own = query_ids[:, None] == ids[None, tile]
        low, high = np.maximum(distances - error, 0), np.where(own, np.inf, distances + error)
        best = np.partition(np.concatenate([best, high], axis=1), k - 1, axis=1)[:, :k]
        query, candidate = np.nonzero((low <= best.max(axis=1)[:, None]) & ~own)
        found.append((query, candidate + at, low[query, candidate], high[query, candidate]))
    query, candidate, low, high = (np.concatenate(part) for part in zip(*found))
    left = low <= best.max(axis=1)[query]
    return query[left], candidate[left], low[left], high[left]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _by_length(vectors: pa.Array):
    """Places of vectors of equal length."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield np.flatnonzero(lengths == length)


def _encode(batches):
    for batch in batches:
        for places in _by_length(batch.column(3)):
            part = batch.take(pa.array(places))
            codes, steps, errors = quantised(_matrix(part.column(3)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.full(len(codes), codes.shape[1], np.int32)), part.column(1), part.column(2),
                 pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(steps), pa.array(errors)],
                names=[f.split()[0] for f in CODED_SCHEMA.split(", ")])


def _measure(batches):
    """Exact distances of pairs of full vectors."""
    for batch in batches:
        for places in _by_length(batch.column(2)):
            part = batch.take(pa.array(places))
            scores = np.sqrt(((_matrix(part.column(3)) - _matrix(part.column(2))) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(scores)],
                                             names=["query_id", "vec_id", "score"])


def _merge(k: int):
    """Keep a heap of the ``k`` nearest for each query; all pairs of a query are in one task."""
    def merge(batches):
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, i, score in zip(*(column.to_pylist() for column in batch.columns)):
                heap, entry = heaps.setdefault(query, []), (-score, -i)
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
        rows = [(query, rank, -i, -score) for query, heap in heaps.items()
                for rank, (score, i) in enumerate(sorted(heap, reverse=True), 1)]
        if rows:
            types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["query_id", "rank", "vec_id", "score"])
    return merge


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector``: one row per id, without vectors that have no place in the space.

    Left out are null ids, vectors that are null, empty or all zero, and those
    that hold a null or a number that isn't finite. Of an id that comes with
    different vectors, the first in array order counts.
    """
    vector = F.col("vector")
    return (vectors.select(F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & vector.isNotNull()
                   & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                                         & (F.abs(x) < float("inf"))), F.lit(False))
                   & F.exists(vector, lambda x: x != 0))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, by Euclidean distance.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ``score`` is the
    distance in double precision, ties go to the smaller id, and a vector with
    the query's own id is no candidate. With fewer candidates, all are returned.
    Vectors are compared with those of equal length only. See :func:`usable` for
    repeated rows and vectors that take no part; other columns are not read.

    Both sides are cut into blocks of bounded size, so a task's memory doesn't
    depend on how many vectors or queries there are.
    """
    ship_package(vectors.sparkSession)
    candidates, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)

    def coded(side: DataFrame) -> DataFrame:
        return side.select("id", F.xxhash64("vector"), F.hash("vector"), "vector").mapInArrow(_encode, CODED_SCHEMA)

    # Of equal vectors those with the smallest ids come first, so no more than these matter.
    equal = Window.partitionBy("same", "same_too").orderBy("id")
    short = coded(candidates).withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
    blocks = -(-vectors.count() // CANDIDATE_BLOCK) or 1
    groups = -(-queries.count() // QUERY_BLOCK) or 1

    def dealt(side: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return side.select("id", "length", "codes", "step", "error",
                           F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))

    def block(side: pa.Table):
        codes = np.frombuffer(b"".join(side.column("codes").to_pylist()), np.int8).reshape(side.num_rows, -1)
        return side.column("id").to_numpy(), (codes, side.column("step").to_numpy(), side.column("error").to_numpy())

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2
        if left.num_rows and right.num_rows:
            (query_ids, wanted), (ids, offered) = block(left), block(right)
            query, candidate, low, high = possible_pairs(query_ids, wanted, ids, offered, k)
            columns = [query_ids[query], ids[candidate], low, high]
        return pa.table([pa.array(c) for c in columns], names=["query_id", "vec_id", "low", "high"])

    keys = ["length", "block", "group"]
    pairs = (dealt(coded(asked), "group", groups, "block", blocks).groupBy(*keys)
             .cogroup(dealt(short, "block", blocks, "group", groups).groupBy(*keys))
             .applyInArrow(join, PAIR_SCHEMA).checkpoint())
    # The k-th smallest upper bound over all blocks rules out more.
    nearest_first = Window.partitionBy("query_id").orderBy("high")
    bounds = (pairs.select("query_id", "high").withColumn("place", F.row_number().over(nearest_first))
              .where(F.col("place") <= k).groupBy("query_id")
              .agg(F.max("high").alias("bound"), F.count("*").alias("known")))
    left = pairs.join(bounds, "query_id").where((F.col("known") < k) | (F.col("low") <= F.col("bound")))
    return (left.select("query_id", "vec_id")
            .join(asked.select(F.col("id").alias("query_id"), F.col("vector").alias("wanted")), "query_id")
            .join(candidates.select(F.col("id").alias("vec_id"), "vector"), "vec_id")
            .select("query_id", "vec_id", "wanted", "vector")
            .mapInArrow(_measure, "query_id long, vec_id long, score double").repartition("query_id")
            .mapInArrow(_merge(k), "query_id long, rank int, vec_id long, score double"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding, among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
