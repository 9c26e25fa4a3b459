"""Exact top-k search by inner product with multi-resolution segment statistics.

For each vector the mean and deviation of its segments are known, of one segment, then
of more. From these follows the least distance that two vectors can have, and with
their lengths the largest inner product: in a segment of n numbers it is n times the
product of the means plus the product of the deviations. A pair is looked at in finer
segments only while this could still reach the query's k-th best score, and multiplied
out if it could to the end. So the result is exact whatever the vectors look like.

Queries and vectors are dealt into blocks, and each task compares one block of queries
with one of vectors that it reads in a stream, the longest first. Nothing is broadcast
or collected, a task holds one block of queries, and only k results a query leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicpulse.llm.frames import read
from topicpulse.llm.vectors import is_finite, matrix, scaled_floor
from topicpulse.workspace import saved

QUERY_BLOCK = 4096
VECTOR_BLOCK = 65_536
SMALL_BLOCK = 4096
AT_ONCE = 1024
SEGMENTS = (1, 4, 16)
EXACT = 2.0**53  # doubles hold all integers up to here


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that their products bound the inner product."""
    starts = np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(int)
    sizes = np.diff(np.append(starts, vectors.shape[1]))
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    squares = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1)
    return np.concatenate([means * np.sqrt(sizes), np.sqrt(squares)], axis=1)


class Search:
    """The best ``k`` of all vectors shown so far for a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        levels = [s for s in SEGMENTS if 2 * s < vectors.shape[1]]
        self.statistics = {s: segment_statistics(vectors, s) for s in levels}
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), dtype=np.int64)

    def show(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        rows, columns = np.arange(len(self.ids)), np.arange(len(ids))
        lengths = np.linalg.norm(vectors, axis=1)
        for segments, of_queries in self.statistics.items():
            most = of_queries[rows] @ segment_statistics(vectors[columns], segments).T
            most += 1e-9 * (1 + np.outer(self.lengths[rows], lengths[columns]))  # more than rounding can take away
            may = most >= self.scores[rows, -1:]
            rows, columns = rows[may.any(axis=1)], columns[may.any(axis=0)]
            if not len(rows):
                return
        scores = self.vectors[rows] @ vectors[columns].T
        scores[self.ids[rows][:, None] == ids[columns]] = -np.inf
        self._keep(rows, scores, ids[columns])

    def _keep(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        needed = self.scores[rows, -1]
        if len(ids) > self.k:
            needed = np.maximum(needed, -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1])
        row, column = np.nonzero((scores >= needed[:, None]) & (scores > -np.inf))
        changed = np.unique(row)
        of = np.concatenate([row, np.repeat(changed, self.k)])
        all_scores = np.concatenate([scores[row, column], self.scores[rows[changed]].ravel()])
        all_ids = np.concatenate([ids[column], self.found[rows[changed]].ravel()])
        order = np.lexsort((all_ids, -all_scores, of))
        of = of[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        best = order[place < self.k].reshape(-1, self.k)
        self.scores[rows[changed]], self.found[rows[changed]] = all_scores[best], all_ids[best]

    def results(self) -> pa.RecordBatch:
        row, place = np.nonzero(self.scores > -np.inf)
        columns = [self.ids[row], self.found[row, place], self.scores[row, place].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def _search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search the blocks of a task, which come one after another, each with its queries first."""
    at, queries, search = None, [], None
    for whole in batches:
        table = pa.Table.from_batches([whole])
        keys = np.stack([table.column(c).to_numpy() for c in ("query_block", "vector_block", "is_vector")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            if end == start:
                continue
            if at is None or tuple(keys[start, :2]) != at:
                if search is not None:
                    yield search.results()
                at, queries, search = tuple(keys[start, :2]), [], None
            part = table.slice(start, end - start).combine_chunks()
            ids, vectors = part.column("id").to_numpy(), matrix(part.column("v").chunk(0)).astype(np.float64)
            if not keys[start, 2]:
                queries.append((ids, vectors))
                continue
            if search is None:
                if not queries:
                    continue
                search = Search(*map(np.concatenate, zip(*queries)), k)
            for i in range(0, len(ids), AT_ONCE):
                search.show(ids[i : i + AT_ONCE], vectors[i : i + AT_ONCE])
    if search is not None:
        yield search.results()


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best vectors for each query.

    Both tables have ``id`` and ``v``, arrays of longs. Vectors of another length than the
    query, and rows with its id, are not its results. Ties go to the smaller id. A score
    has to stay below 2**53. Repeated queries count once, repeated vectors each.
    """
    session = vectors.sparkSession
    longest = vectors.select(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0] or 0
    if longest >= EXACT:
        raise ValueError("inner products beyond 2**53 can't be compared exactly")
    queries = queries.groupBy("id").agg(F.min("v").alias("v"))
    n_queries, n_vectors = queries.count(), vectors.count()
    query_blocks = max(1, -(-n_queries // QUERY_BLOCK))
    spread = min(session.sparkContext.defaultParallelism, -(-n_vectors // SMALL_BLOCK))
    vector_blocks = max(1, -(-n_vectors // VECTOR_BLOCK), spread)
    block = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("v").alias("size")
    order = F.aggregate("v", F.lit(0.0), lambda s, x: s - x.cast("double") * x).alias("shortness")
    asked = queries.select(
        block(query_blocks, 1).alias("query_block"), every(vector_blocks).alias("vector_block"), F.lit(0).alias("is_vector"), "id", "v", length, order
    )
    shown = vectors.select(
        every(query_blocks).alias("query_block"), block(vector_blocks, 2).alias("vector_block"), F.lit(1).alias("is_vector"), "id", "v", length, order
    )
    # Vectors of different lengths never meet: the length is part of the block's number.
    both = asked.union(shown).withColumn("vector_block", F.col("vector_block") + F.col("size").cast("long") * vector_blocks)
    cells = ["query_block", "vector_block"]
    dealt = both.repartition(*cells).sortWithinPartitions(*cells, "is_vector", "shortness").drop("size", "shortness")
    found = dealt.mapInArrow(lambda batches: _search_blocks(batches, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for each one whose id is divisible by 50.

    Vectors are taken in steps of 1/256. Those that are null or empty, or hold null or
    non-finite numbers, take no part.
    """
    usable = read(spark, tables_dir, "embeddings").where(is_finite("embedding") & F.col("vec_id").isNotNull())
    vectors = saved(usable.select(F.col("vec_id").alias("id"), scaled_floor("embedding", 256).alias("v")))
    return top_inner_products(vectors, vectors.where("id % 50 = 0"), 5)
