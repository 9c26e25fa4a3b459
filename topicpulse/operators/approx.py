"""Approximate aggregates from mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
TRACKED_ITEMS = 10_000


def approx_distinct(df: DataFrame, group: list[str], col: str, out: str) -> DataFrame:
    """HyperLogLog estimate of distinct ``col`` values per group (about 0.8% error).

    The sketch is merged across tasks, so a hot group costs no more shuffle
    than a cold one.  Nulls are not counted.
    """
    return df.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double").alias(out)
    )


def approx_quantiles(
    df: DataFrame, group: list[str], cols: list[str], percents: list[int]
) -> DataFrame:
    """Per-group quantiles of each column from mergeable sketches.

    Each value returned is one of the input values whose rank is within
    ``n / QUANTILE_ACCURACY`` of the requested rank.
    """
    qs = [p / 100.0 for p in percents]
    aggs = [
        F.percentile_approx(c, qs, QUANTILE_ACCURACY).alias(f"_{c}") for c in cols
    ]
    out = df.groupBy(*group).agg(*aggs)
    picks = [
        F.col(f"_{c}")[i].cast("long").alias(f"{c}_p{p}")
        for c in cols
        for i, p in enumerate(percents)
    ]
    return out.select(*group, *picks)


def heavy_hitters(items: DataFrame, col: str, support: float, out: str) -> DataFrame:
    """The items that make up at least about ``support`` of all rows, with estimated counts.

    A frequent-items sketch follows up to TRACKED_ITEMS items a task and merges
    across tasks, so memory does not depend on the number of distinct items. Its
    counts are off by less than 0.05% of all rows.
    """
    most = math.ceil(2 / support)  # no more items can reach half the support
    sketch = F.call_function("approx_top_k", F.col(col), F.lit(most), F.lit(TRACKED_ITEMS))
    top = items.where(F.col(col).isNotNull()).agg(sketch.alias("_top"), F.count(F.lit(1)).alias("_n"))
    each = top.select("_n", F.inline("_top"))
    return each.where(F.col("count") >= F.col("_n") * F.lit(support)).select(
        F.col("item").alias(col), F.col("count").cast("double").alias(out)
    )
