"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: a rotation learned from a sample turns them so
that the signs of their coordinates say as much as possible. Every code is
split into substrings of 16 bits, each with an index of its own. If two codes
differ in at most ``r`` bits, then in some substring they differ in few
(pigeonhole), so looking up each substring's close values finds every code
within the radius. These candidates are ranked by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsight.llm.frames import stored

# The rotation and the radius are fitted on at most this many vectors.
SAMPLE = 8_000
SAMPLE_QUERIES = 400
# Share of the sample's true neighbours that the radius has to take in.
WANTED = 0.97
MAX_BITS, PART_BITS = 64, 16
# Queries that are searched together; a block of them is sent to all tasks.
QUERY_BLOCK = 20_000
ONES = np.array([bin(i).count("1") for i in range(1 << PART_BITS)], "u1")
FOUND = "query_id long, vec_id long, score double"


@dataclass
class BinaryCodes:
    mean: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings per vector."""
        bits = (vectors - self.mean) @ self.rotation > 0
        padded = np.zeros((len(bits), -(-bits.shape[1] // PART_BITS) * PART_BITS), bool)
        padded[:, :bits.shape[1]] = bits
        return np.packbits(padded, axis=1).view("<u2")


def fit_codes(vectors: np.ndarray, k: int, seed: int = 3) -> BinaryCodes:
    """Rotate the main components until their signs lie closest to them, then set the radius."""
    mean = vectors.mean(0)
    _, _, axes = np.linalg.svd(vectors - mean, full_matrices=False)
    axes = axes[:MAX_BITS].T
    turned = (vectors - mean) @ axes
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(40):
        left, _, right = np.linalg.svd(np.sign(turned @ rotation).T @ turned)
        rotation = (left @ right).T
    codes = BinaryCodes(mean, axes @ rotation)
    coded = codes.encode(vectors)
    apart = []
    for i in range(min(SAMPLE_QUERIES, len(vectors))):
        distance = ((vectors - vectors[i]) ** 2).sum(1)
        distance[i] = np.inf
        nearest = np.argsort(distance)[:min(k, len(vectors) - 1)]
        apart += ONES[coded[nearest] ^ coded[i]].sum(1).tolist()
    codes.radius = int(np.quantile(apart, WANTED, method="higher")) if apart else MAX_BITS
    return codes


class SubstringIndex:
    """The codes of one batch of vectors, indexed by each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = [np.unique(part, return_inverse=True) for part in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes that differ from ``code`` in at most ``radius`` bits."""
        # If no substring among the first ``rest + 1`` is within ``each`` bits
        # and none of the others within ``each - 1``, more than ``radius`` differ.
        each, rest = divmod(radius, len(self.parts))
        near = np.zeros(len(self.codes), bool)
        for i, (values, place) in enumerate(self.parts):
            near |= (ONES[values ^ code[i]] <= (each if i <= rest else each - 1))[place]
        candidates = np.flatnonzero(near)
        apart = ONES[self.codes[candidates] ^ code].sum(1)
        return candidates[apart <= radius]


def _nearest_ids(ids: np.ndarray, distance: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` nearest different ids, nearest first."""
    order = np.lexsort((ids, distance))
    for head in (order[:2 * k], order):
        first = np.sort(np.unique(ids[head], return_index=True)[1])
        if len(first) >= k:
            break
    return head[first[:k]]


def _searcher(query_ids: np.ndarray, queries: np.ndarray, codes: BinaryCodes, radius: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded = codes.encode(queries)
        best = [(np.empty(0), np.empty(0, "i8"))] * len(queries)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            index = SubstringIndex(codes.encode(vectors))
            for i, query in enumerate(queries):
                found = index.within(coded[i], radius)
                found = found[ids[found] != query_ids[i]]
                distance = np.sqrt(((vectors[found] - query) ** 2).sum(1))
                distance = np.concatenate((best[i][0], distance))
                names = np.concatenate((best[i][1], ids[found]))
                order = _nearest_ids(names, distance, k)
                best[i] = distance[order], names[order]
        sizes = [len(names) for _, names in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, sizes)), pa.array(np.concatenate([n for _, n in best])),
                 pa.array(np.concatenate([d for d, _ in best]))], ["query_id", "vec_id", "score"])

    return search


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the vector in double precision, of the rows that can be compared.

    Null and zero vectors, those with null or non-finite components, and those
    whose length isn't the most common one (of equally common ones, the longest)
    take no part.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", values.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists(values, lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def _blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the queries, at most about ``QUERY_BLOCK`` at a time."""
    n = -(-queries.count() // QUERY_BLOCK)
    for block in range(n):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n)) == block).orderBy("vec_id").toPandas()
        if len(rows):
            yield rows["vec_id"].to_numpy(), np.stack(rows["vector"])


def _search(vectors: DataFrame, queries: DataFrame, codes: BinaryCodes, radius: int, k: int) -> DataFrame:
    """The ``k`` nearest of each query within the radius, one job for each block of queries."""
    found = vectors.sparkSession.createDataFrame([], f"{FOUND}, rank int")
    # Each task sends at most k rows per query.
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    for ids, block in _blocks(queries):
        near = vectors.mapInArrow(_searcher(ids, block, codes, radius, k), FOUND)
        near = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        # Written before the next block is fetched, so the driver holds few at a time.
        found = found.unionByName(stored(near.withColumn("rank", rank).where(F.col("rank") <= k), "neighbours"))
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``. A query isn't its own neighbour. ``score`` is the Euclidean
    distance, ties go to the smaller ``vec_id``. Rows that repeat a ``vec_id`` are
    one vector, for which the nearest of them counts. Queries with fewer than ``k``
    vectors within the radius are compared with all vectors. An empty table
    gives no rows.
    """
    usable = usable_vectors(vectors)
    queries = usable.where(is_query)
    rows = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    if rows.empty:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                             F.lit(0.0).alias("score")).limit(0)
    codes = fit_codes(np.stack(rows["vector"]), k)
    found = _search(usable, queries, codes, codes.radius, k)
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti")
    rest = _search(usable, short, codes, MAX_BITS, k)
    found = found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")
