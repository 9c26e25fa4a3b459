"""Groups of ids that links tie together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.workspace import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked to by any path.

    ``links`` has two long columns. Only ids with a link to another id are
    returned; repeated links, loops and links with a null add nothing. Each
    round points all neighbours of an id at the smallest of them, once upwards
    and once downwards, until every id points straight at its root; the rounds
    grow with the logarithm of the longest path. Links never leave the cluster,
    and an id with many links is only ever aggregated or joined.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = saved(links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where((a != b)).distinct())
    while not _rooted(links):
        both = links.union(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
        lowest = both.groupBy("id").agg(F.least("id", F.min("to")).alias("low"))
        up = both.join(lowest, "id").where("to > id").select(F.col("to").alias("id"), F.col("low").alias("to")).distinct()
        lowest = up.groupBy("id").agg(F.min("to").alias("low"))
        down = up.join(lowest, "id").select(
            F.when(F.col("to") == F.col("low"), F.col("id")).otherwise(F.col("to")).alias("id"), F.col("low").alias("to")
        )
        links = saved(down.distinct())
    roots = links.select(F.col("to").alias("id"), "to").distinct()
    return links.union(roots).select("id", F.col("to").alias("component"))


def _rooted(links: DataFrame) -> bool:
    """Whether every id points at one id that points nowhere itself."""
    ends = links.select("id", F.lit(1).alias("n")).union(links.select(F.col("to").alias("id"), F.lit(0).alias("n")).distinct())
    sums = ends.groupBy("id").agg(F.sum("n").alias("n"), F.count("*").alias("rows"))
    return sums.where("n > 1 or n = 1 and rows > 1").isEmpty()
