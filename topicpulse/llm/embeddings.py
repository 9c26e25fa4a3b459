"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are projected on many random lines. On each line, another vector collides
with a vector if it lies in a window centred on it. Close vectors collide on most
lines. The window and the number of collisions that a pair needs are calibrated
on random pairs at exactly the threshold, so that nearly all of these pass; a pair
that passes is then compared by its cosine in double precision.

Counting needs candidates. Further lines are sorted too and cut in their middle, and
several such lines together divide the vectors into cells; all pairs in a cell are
counted. The cuts lie where the vectors do, so a direction that all vectors share
does not gather them in a few cells. Lines for a division and divisions are weighed
against each other on a sample: as many divisions as the wanted recall needs, with
the least work. If no division helps, all vectors form one cell.

Equal vectors are handled as one. A pair that shares cells in several divisions
counts in the first only, so links are added up without ever listing pairs.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.llm.frames import read
from topicpulse.llm.links import compare_within, spanning
from topicpulse.operators.groups import components
from topicpulse.workspace import saved

COSINE = 0.95
RECALL = 0.995
LINES = 24
TRIAL_LINES = 256
SAMPLE_ROWS = 20_000  # the cuts and the number of divisions are fitted on so many vectors
MOST_DIVISIONS = 1000
COMPARED_FOR_A_ROW = 256  # comparisons that take about as long as sending a vector to its cell


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Projections:
    """Lines, cells, window and needed collisions for vectors of one dimension."""

    def __init__(self, sample: np.ndarray, rows: int, cosine: float, recall: float):
        """Fit to ``sample``, some of the ``rows`` unit vectors."""
        dimension = sample.shape[1]
        random = np.random.default_rng(dimension)
        a = sample[random.permutation(np.arange(SAMPLE_ROWS) % len(sample))]
        other = random.normal(size=a.shape)
        other -= (other * a).sum(axis=1, keepdims=True) * a
        norms = np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
        b = cosine * a + np.sqrt(1 - cosine**2) * other / norms
        self.cosine = cosine
        self.lines = unit(random.normal(size=(LINES, dimension))).T
        apart = np.abs(a @ self.lines - b @ self.lines)
        self.window = float(np.quantile(apart, 0.9))
        missed = (1 - recall) / 2
        self.needed = int(np.quantile((apart <= self.window).sum(axis=1), missed))

        trial = random.normal(size=(dimension, TRIAL_LINES))
        middle = np.median(sample @ trial, axis=0)
        sides = a @ trial > middle
        near = (sides == (b @ trial > middle)).mean(axis=1)  # how often a cut leaves a close pair together
        any_two = (sides == np.roll(sides, 1, axis=0)).mean(axis=1)
        self.cuts, self.divisions = _least_work(near, any_two, rows, missed)
        self.cutting = random.normal(size=(dimension, self.divisions * self.cuts))
        self.middles = np.median(sample @ self.cutting, axis=0)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each division."""
        sides = (vectors @ self.cutting > self.middles).reshape(len(vectors), self.divisions, self.cuts)
        return sides @ (1 << np.arange(self.cuts))

    def linked(self, vectors: np.ndarray) -> np.ndarray:
        """Which pairs collide often enough and have at least the wanted cosine."""
        places = vectors @ self.lines
        counts = np.zeros((len(vectors), len(vectors)), dtype=np.uint8)
        for line in places.T:
            counts += np.abs(line[:, None] - line[None, :]) <= self.window
        rows, others = np.nonzero(np.triu(counts >= self.needed, 1))
        near = np.zeros(counts.shape, dtype=bool)
        for at in range(0, len(rows), 1 << 16):
            i, j = rows[at : at + (1 << 16)], others[at : at + (1 << 16)]
            near[i, j] = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= self.cosine
        return near | near.T


def _least_work(near: np.ndarray, any_two: np.ndarray, rows: int, missed: float) -> tuple[int, int]:
    """Cuts for a division and the divisions that meet all but ``missed`` of the close pairs with the least work.

    ``near`` and ``any_two`` hold, for pairs at the threshold and for any pairs,
    the share of cuts that leave the pair on one side.
    """
    best, least = (0, 1), 1 + rows / COMPARED_FOR_A_ROW
    for cuts in range(1, int(np.log2(max(2, rows))) + 1):
        apart = 1 - near**cuts
        enough = lambda divisions: (apart**divisions).mean() <= missed
        if not enough(MOST_DIVISIONS):
            break
        divisions = bisect_left(range(1, MOST_DIVISIONS), True, key=enough) + 1
        work = divisions * (1 + rows * (any_two**cuts).mean() / COMPARED_FOR_A_ROW)
        if work < least:
            best, least = (cuts, divisions), work
    return best


def _fitted(classes: DataFrame, cosine: float, recall: float) -> dict[int, Projections]:
    """Projections for each dimension; one that the sample lacks has few vectors, and any directions stand for them."""
    sizes = {r.d: r.n for r in classes.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n")).collect()}
    sample = classes.select("v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow().column("v").to_pylist()
    fitted = {}
    for d, n in sizes.items():
        some = [v for v in sample if len(v) == d] or np.random.default_rng(d).normal(size=(SAMPLE_ROWS, d))
        fitted[d] = Projections(unit(np.array(some)), n, cosine, recall)
    return fitted


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def class_links(classes: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """``id``, ``to`` and ``n`` for distinct vectors ``v`` with an ``id`` and ``copies``.

    Rows with ``to`` equal to ``id`` add up to the copies of all vectors linked to
    ``id``. The other rows are links that connect what all links connect.
    """
    fitted = _fitted(classes, cosine, recall)

    def divide(batches):
        for batch in batches:
            lengths = np.diff(batch.column("v").offsets.to_numpy())
            for d in np.unique(lengths):
                some = batch.take(pa.array(np.flatnonzero(lengths == d)))
                cells = fitted[int(d)].cells(unit(_matrix(some.column("v"))))
                for division in range(cells.shape[1]):
                    key = int(d) << 44 | division << 32 | cells[:, division]
                    yield pa.RecordBatch.from_arrays([pa.array(key), *some.columns], names=["key", *batch.schema.names])

    def compare(group: pa.Table, side: np.ndarray) -> pa.Table | None:
        key = group.column("key")[0].as_py()
        projections, division = fitted[key >> 44], key >> 32 & 0xFFF
        vectors = unit(_matrix(group.column("v")))
        near = projections.linked(vectors)
        if side.any():
            near &= side[:, None] != side[None, :]
        rows, others = np.nonzero(near)
        if not len(rows):
            return None
        cells = projections.cells(vectors)[:, :division]
        before = np.zeros(len(rows), dtype=bool)
        for cell in cells.T:
            before |= cell[rows] == cell[others]
        ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
        near[rows[before], others[before]] = False
        ends, roots = spanning(near, ids)
        n = near @ copies
        some = np.flatnonzero(n)
        return pa.table(
            {
                "id": np.concatenate([ends, ids[some]]),
                "to": np.concatenate([roots, ids[some]]),
                "n": np.concatenate([np.zeros(len(ends), np.int64), n[some]]),
            }
        )

    keyed = classes.select("id", "copies", "v").mapInArrow(
        divide, f"key long, id long, copies long, v {dict(classes.dtypes)['v']}"
    )
    return compare_within(keyed, "key", "id", compare, "id long, to long, n long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of at least ``cosine`` that were
    found; ``component_id`` is the smallest id that links lead to. Vectors that are
    null, empty or zero, or hold null or non-finite numbers, link with nothing, and
    neither do vectors of different dimensions. Each copy of a row is a vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    classes = vectors.where(usable).groupBy(F.col("embedding").alias("v"))
    classes = saved(classes.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    links = saved(class_links(classes, cosine, recall))
    groups = components(links.select("id", "to"))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    known = classes.join(groups, "id", "left").join(counts, "id", "left").select(
        "v", F.coalesce("component", "id").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n")
    )
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("v"))
    component = F.coalesce("component", "vec_id")
    return rows.join(known, "v", "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.95."""
    return near_duplicate_vectors(read(spark, tables_dir, "embeddings"))
