"""Comparing the rows that share a key."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.workspace import saved

BLOCK_ROWS = 1024
BROADCAST_KEYS = 50_000


def compare_within(
    rows: DataFrame, key: str, spread: str, compare: Callable[[pa.Table, np.ndarray], pa.Table | None], result: str
) -> DataFrame:
    """Apply ``compare`` to the rows of each ``key``, in blocks of a bounded size.

    The rows of a key that is in more than BLOCK_ROWS of them are dealt by a hash
    of ``spread`` into blocks, and a task gets two blocks at a time, so each pair
    of rows meets in some call. ``compare`` gets a table of rows and, for each, 0
    or 1: rows of the same side were compared in another call unless all are 0.
    """
    sizes = rows.groupBy(key).count().where(F.col("count") > BLOCK_ROWS)
    sizes = saved(sizes.select(key, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("_blocks")))
    many = sizes.count()
    dealt = rows if not many else rows.join(F.broadcast(sizes) if many <= BROADCAST_KEYS else sizes, key, "left")
    if many:
        own = F.pmod(F.xxhash64(F.lit(7), spread), F.col("_blocks")).cast("int")
        pairs = F.transform(
            F.sequence(F.lit(0), F.col("_blocks") - 1),
            lambda other: F.struct(
                F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), (own > other).cast("int").alias("side")
            ),
        )
        alone = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high"), F.lit(0).alias("side")))
        dealt = dealt.withColumn("_pair", F.explode(F.when(F.col("_blocks").isNull(), alone).otherwise(pairs)))
        dealt = dealt.select(*rows.columns, "_pair.*")
    else:
        dealt = dealt.select(*rows.columns, *[F.lit(0).alias(c) for c in ("low", "high", "side")])
    by = [key, "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table]).combine_chunks()
            starts = _starts(waiting, by)
            yield from _each(waiting, starts, compare)
            waiting = waiting.slice(starts[-1])
        if waiting is not None:
            yield from _each(waiting, np.append(_starts(waiting, by), waiting.num_rows), compare)

    return dealt.repartition(*by).sortWithinPartitions(*by).mapInArrow(run, result)


def _starts(table: pa.Table, by: list[str]) -> np.ndarray:
    new = np.ones(table.num_rows, dtype=bool)
    new[1:] = False
    for name in by:
        values = table.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _each(table: pa.Table, starts: np.ndarray, compare) -> Iterator[pa.RecordBatch]:
    """Results for the groups between ``starts``; a single row has nothing to be compared with."""
    found = []
    for at in np.flatnonzero(np.diff(starts) > 1):
        group = table.slice(starts[at], starts[at + 1] - starts[at])
        result = compare(group, group.column("side").to_numpy())
        if result is not None and result.num_rows:
            found.append(result)
    if found:
        yield from pa.concat_tables(found).combine_chunks().to_batches()


def spanning(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few links that connect what the matrix ``linked`` connects: each id with the first one reached."""
    left = linked.any(axis=1)
    ends, roots = [], []
    while left.any():
        root = int(np.flatnonzero(left)[0])
        reached = np.zeros(len(ids), dtype=bool)
        edge = np.zeros(len(ids), dtype=bool)
        edge[root] = True
        while edge.any():
            reached |= edge
            edge = linked[edge].any(axis=0) & ~reached
        left &= ~reached
        reached[root] = False
        ends.append(ids[reached])
        roots.append(np.full(len(ends[-1]), ids[root]))
    none = np.empty(0, dtype=ids.dtype)
    return np.concatenate([none, *ends]), np.concatenate([none, *roots])
