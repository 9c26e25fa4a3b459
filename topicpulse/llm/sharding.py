"""Shuffle documents reproducibly into shards with a Feistel permutation.

Documents are numbered 0 to n-1 in the order of their ids. A keyed Feistel
network permutes these numbers: it permutes the next larger even power of two,
and a number that lands at n or beyond is sent through again until it lands
below n (cycle walking). The new number gives shard and slot by arithmetic, so
anyone who knows n, the key and the number of shards can compute where the k-th
document is, or which document is at a place, without reading the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicpulse.llm.frames import read
from topicpulse.workspace import saved

SHARDS = 8
KEY = 2024
ROUNDS = 6


class Permutation:
    """A keyed bijection of 0 .. n-1 and its inverse, on numpy arrays."""

    def __init__(self, n: int, key: int = KEY, rounds: int = ROUNDS):
        self.n = n
        self.half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = np.random.default_rng(key).integers(0, 2**63, rounds, dtype=np.uint64)

    def _mix(self, x: np.ndarray, key: np.uint64) -> np.ndarray:
        """A well-mixed function of half a number (the finaliser of splitmix64)."""
        x = x + key
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(31))) & self.mask

    def _once(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys:
            left, right = right, left ^ self._mix(right, key)
        return (left << self.half) | right

    def _back(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ self._mix(left, key), left
        return (left << self.half) | right

    def _walk(self, x: np.ndarray, step) -> np.ndarray:
        x = step(x.astype(np.uint64))
        while (outside := x >= self.n).any():
            x[outside] = step(x[outside])
        return x.astype(np.int64)

    def forward(self, x: np.ndarray) -> np.ndarray:
        return self._walk(x, self._once)

    def inverse(self, x: np.ndarray) -> np.ndarray:
        return self._walk(x, self._back)


def numbered(rows: DataFrame, order: list[str], name: str = "number") -> tuple[DataFrame, int]:
    """``rows`` with their global rank by ``order`` from 0, and how many there are.

    The rows are dealt out by range once and saved with the part they fell into;
    ranks within a part then need only the sizes of the parts before it. Equal
    rows get different numbers. Nulls come first.
    """
    dealt = saved(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    starts, total = [], 0
    for part, n in sorted(dealt.groupBy("_part").count().collect()):
        starts.append((part, total))
        total += n
    offsets = dealt.sparkSession.createDataFrame(starts, "_part int, _start long")
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    ranked = dealt.withColumn("_rank", within).join(F.broadcast(offsets), "_part")  # a row for each part
    return ranked.select(*rows.columns, (F.col("_start") + F.col("_rank") - 1).alias(name)), total


def assign_shards(rows: DataFrame, order: list[str], shards: int = SHARDS, key: int = KEY) -> DataFrame:
    """``rows`` with ``shard`` (0 .. shards-1) and ``slot`` (gapless from 0 in each shard).

    The sizes of two shards differ by one row at most. ``order`` names the
    columns that number the rows; rows equal in all of them are interchangeable,
    and null ids are numbered first. An empty table gives no rows.
    """
    ranked, total = numbered(rows, order)
    permutation = Permutation(total, key)

    @F.pandas_udf("long")
    def shuffled(number: pd.Series) -> pd.Series:
        return pd.Series(permutation.forward(number.to_numpy()))

    placed = ranked.withColumn("number", shuffled("number"))
    return placed.select(
        *rows.columns,
        (F.col("number") % shards).cast("int").alias("shard"),
        F.expr(f"number div {shards}").alias("slot"),
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    sizes = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(sizes, ["doc_id", "text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
