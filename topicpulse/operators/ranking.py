"""Exact ranking operators that never put a whole group in one task.

A per-group window puts every row of a group in one task, and one keyword or
account can hold a third of all rows.  These operators split each group
first: top-k ranks inside hash buckets of a group and then ranks only the
bucket winners; quantiles range-partition the sorted values, so a large group
is spread over many tasks, and add up counts across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.workspace import saved

DEFAULT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    bucket_by: list[str],
    buckets: int = DEFAULT_BUCKETS,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under the total order ``order``, ranked 1..k.

    ``bucket_by`` columns spread a group's rows over ``buckets`` sub-groups; a
    row in the group's top ``k`` is also in its bucket's top ``k``, so ranking
    the bucket winners gives the exact answer.
    """
    salt = F.pmod(F.xxhash64(*bucket_by), F.lit(buckets))
    local = (
        df.withColumn("_bucket", salt)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    ranked = local.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def nearest_rank_quantiles(
    df: DataFrame,
    group: list[str],
    value: str,
    percents: list[int],
    partitions: int | None = None,
) -> DataFrame:
    """Exact nearest-rank quantiles per group, for whole percentages.

    For each ``p`` the result column ``p{p}`` is the smallest value ``v`` with
    at least ``p`` percent of the group's rows at or below ``v``.  Values are
    first counted per distinct value, then range-partitioned by (group, value):
    each task sums its own slice, and a small table of slice totals gives each
    slice its offset within the group.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(counts.repartitionByRange(n_parts, *group, value).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_cum",
        F.sum("_c").over(
            Window.partitionBy("_pid", *group)
            .orderBy(value)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    slices = ranged.groupBy("_pid", *group).agg(F.sum("_c").alias("_slice"))
    offsets = slices.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_slice").over(
                Window.partitionBy(*group)
                .orderBy("_pid")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).withColumn("_n", F.sum("_slice").over(Window.partitionBy(*group)))
    joined = local.join(offsets.drop("_slice"), ["_pid", *group])
    at_or_below = F.col("_offset") + F.col("_cum")
    aggs = [
        F.min(F.when(at_or_below * F.lit(100) >= F.col("_n") * F.lit(p), F.col(value))).alias(f"p{p}")
        for p in percents
    ]
    return joined.groupBy(*group).agg(*aggs)


def _ranged(df: DataFrame, group: list[str], order: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved(df.repartitionByRange(n, *group, *order).withColumn("_pid", F.spark_partition_id()))


def next_in_order(
    df: DataFrame, group: list[str], order: str, out: str = "next", partitions: int | None = None
) -> DataFrame:
    """Add the next greater ``order`` value within each group (null for the last).

    Rows are range-partitioned by (group, order); each slice finds its own
    successors, and the first value of the following slice of the same group
    closes each slice.  ``order`` values must be distinct within a group.
    """
    ranged = _ranged(df, group, [order], partitions)
    within = ranged.withColumn(out, F.lead(order).over(Window.partitionBy("_pid", *group).orderBy(order)))
    firsts = ranged.groupBy("_pid", *group).agg(F.min(order).alias("_first"))
    following = firsts.withColumn(
        "_following", F.lead("_first").over(Window.partitionBy(*group).orderBy("_pid"))
    ).drop("_first")
    joined = within.join(following, ["_pid", *group])
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_following"))).drop("_pid", "_following")


def running_max_before(
    df: DataFrame, group: list[str], order: str, value: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Add the maximum of ``value`` over rows of the group with a smaller ``order``.

    Null when there is none.  ``order`` values must be distinct within a group.
    Computed per range slice and carried across slices through a small table
    of slice maxima, so no group is held by one task.
    """
    ranged = _ranged(df, group, [order], partitions)
    local = ranged.withColumn(
        "_local",
        F.max(value).over(
            Window.partitionBy("_pid", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    slices = ranged.groupBy("_pid", *group).agg(F.max(value).alias("_slice"))
    carried = slices.withColumn(
        "_carry",
        F.max("_slice").over(
            Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_slice")
    joined = local.join(carried, ["_pid", *group])
    best = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(out, best).drop("_pid", "_local", "_carry")
