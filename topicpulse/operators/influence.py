"""Influence of accounts from the links between them."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.workspace import run_dir, saved

FOLLOWED = 0.85
ERROR = 1e-4
STEPS_AT_ONCE = 5


def influence(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """``account``, ``links_in`` and ``influence``; the influences sum to 1.

    ``accounts`` has one column of distinct names. ``links`` has ``source``,
    ``target`` and ``n``, one row per pair of different accounts. A reader moves
    from account to account: mostly along a link, else, and wherever there is
    none, to any account. An account's influence is the share of time spent there.

    All accounts get the same share of the jumps, so it is enough to count visits
    for one jump to each and to scale them at the end. No step then needs a
    total. Only accounts with links of their own take part in the steps. Visits only
    grow, and each step adds at most FOLLOWED times what the last one added. The
    steps stop once all further ones can't change any influence by more than ERROR of it.
    """
    accounts = accounts.toDF("account")
    totals = links.groupBy("source").agg(F.sum("n").alias("_all"))
    shares = saved(
        links.join(totals, "source").select("source", "target", "n", (F.lit(FOLLOWED) * F.col("n") / F.col("_all")).alias("_share"))
    )
    sources = saved(shares.select(F.col("source").alias("account")).distinct())
    between = saved(shares.join(sources.withColumnRenamed("account", "target"), "target", "left_semi").select("source", "target", "_share"))

    folder = run_dir(accounts.sparkSession, "influence")
    rounds = count()
    visits, total, added = sources.withColumn("visits", F.lit(1.0)), float(sources.count()), None
    while added is None or added / STEPS_AT_ONCE * FOLLOWED / (1 - FOLLOWED) > ERROR:
        for _ in range(STEPS_AT_ONCE):
            visits = _step(sources, between, visits)
        # Read from files, the table has its true size; estimates would grow with every join.
        visits = _written(visits, f"{folder}/{next(rounds)}")
        before, total = total, visits.agg(F.sum("visits")).first()[0] or 0.0
        added = total - before

    received = _received(shares, visits, F.sum("n").alias("links_in"))
    every = saved(
        accounts.join(received, "account", "left").select(
            "account",
            F.coalesce("links_in", F.lit(0)).cast("long").alias("links_in"),
            (1 + F.coalesce("_received", F.lit(0.0))).alias("visits"),
        )
    )
    total = every.agg(F.sum("visits")).first()[0]
    return every.select("account", "links_in", (F.col("visits") / F.lit(total)).alias("influence"))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _received(shares: DataFrame, visits: DataFrame, *more) -> DataFrame:
    """What accounts pass on along their links, summed for each account that gets any."""
    moved = shares.join(visits.withColumnRenamed("account", "source"), "source")
    return moved.groupBy(F.col("target").alias("account")).agg(F.sum(F.col("visits") * F.col("_share")).alias("_received"), *more)


def _step(sources: DataFrame, between: DataFrame, visits: DataFrame) -> DataFrame:
    got = sources.join(_received(between, visits), "account", "left")
    return got.select("account", (1 + F.coalesce("_received", F.lit(0.0))).alias("visits"))
