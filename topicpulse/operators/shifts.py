"""Lasting changes in the level of a series, by exact segmentation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_HOURS = 24
PENALTY = 4.0


def segments(x: np.ndarray, shortest: int, penalty: float = PENALTY) -> list[int]:
    """The first places of the segments of ``x`` that cost least.

    A segmentation costs the squared deviations from the segments' means plus, for each
    segment, ``penalty * v * ln(n)``; v is half the mean squared step between neighbours.
    Of equal costs, the one with the fewest segments is taken, then the earliest cuts.
    """
    n = len(x)
    if n < 2 * shortest:
        return [0]
    each = penalty * np.mean(np.diff(x) ** 2.0) / 2 * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - shortest, -1, -1):
        ends = np.append(np.arange(start + shortest, n - shortest + 1), n)
        inside = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(inside, 0) + each + cost[ends]
        least = total <= total.min() + 1e-9 * (1 + abs(total.min()))
        best = min(zip(count[ends[least]], ends[least]))
        cost[start], count[start], following[start] = total.min(), best[0] + 1, best[1]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def hourly_shifts(hourly: DataFrame, shortest: int = SHORTEST_HOURS) -> DataFrame:
    """Segments of each topic's hourly ``net``: ``topic, start_hour, hours, mean_net``.

    ``hourly`` has one row per ``topic`` and ``hour``; hours between the first and the last
    without a row count as 0. A topic's series has a number for each hour, however many
    messages there were, so a task can hold it.
    """

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["hour"].min()
        x = np.zeros(rows["hour"].max() - first + 1)
        x[rows["hour"] - first] = rows["net"]
        starts = segments(x, shortest)
        ends = [*starts[1:], len(x)]
        means = [x[a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame({"topic": rows["topic"].iloc[0], "hour": first + np.array(starts), "hours": np.subtract(ends, starts), "mean_net": means})

    numbered = hourly.select("topic", F.expr("unix_seconds(hour) div 3600").alias("hour"), "net")
    found = numbered.groupBy("topic").applyInPandas(cut, "topic string, hour long, hours long, mean_net double")
    return found.select("topic", F.timestamp_seconds(F.col("hour") * 3600).alias("start_hour"), "hours", "mean_net")
