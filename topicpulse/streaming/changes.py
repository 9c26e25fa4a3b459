"""Keyword totals kept up to date as polls land, with a log of every change.

When a newer copy of a post lands, the score of the copy before is taken back and the new
one added. The changes are booked under the poll that brought the newer copy. What is
stored of a post is narrow: the copies that were the newest in their turn, with their
keywords and counts. The table is cut into parts by ranges of post ids, and a batch works
out again only the parts that its posts fall into, so polls may also land out of order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.operators.lexicon import InlineLexicon
from topicpulse.operators.posts import english_posts
from topicpulse.operators.ranking import running_max_before
from topicpulse.operators.routing import LOWER, route, with_lower
from topicpulse.operators.scoring import score
from topicpulse.sinks.tables import newest_parts, overwrite_partitions, part_of, touched_parts

#: Ordered by its first two fields, which differ between the copies of a post.
COPY = "struct<fetched_at: timestamp, poll_id: long, pos: long, neg: long, topics: array<struct<position: int, topic: string>>>"
COPIES_SCHEMA = f"post_id long, poll_id long, copy {COPY}, part long, batch_id long"
CHANGES_SCHEMA = "poll_id long, topic string, copies long, pos long, neg long, part long, batch_id long"
COUNTS = ["copies", "pos", "neg"]


def scored_fetches(posts: DataFrame, keywords: DataFrame, lexicon: InlineLexicon | DataFrame) -> DataFrame:
    """One row per English post and poll: ``post_id, poll_id, copy``, also for posts without a keyword."""
    key = ["post_id", "poll_id"]
    rows = with_lower(english_posts(posts).select(*key, "fetched_at", "text"))
    scored = score(rows, lexicon, key=key, lower_col=LOWER).drop("text")
    routed = route(scored, keywords, keep_unrouted=True).drop(LOWER)
    topic = F.when(F.col("position").isNotNull(), F.struct("position", "topic"))
    fetched = routed.groupBy(*key).agg(
        F.max(F.struct("fetched_at", "pos", "neg")).alias("s"), F.array_sort(F.collect_set(topic)).alias("topics")
    )
    return fetched.select(*key, F.struct("s.fetched_at", "poll_id", "s.pos", "s.neg", "topics").cast(COPY).alias("copy"))


def replacements(copies: DataFrame) -> DataFrame:
    """The copies that were the newest of their post when their poll landed, with the copy that each replaced."""
    ordered = running_max_before(copies, ["post_id"], "poll_id", "copy", "replaced")
    return ordered.where(F.col("replaced").isNull() | (F.col("copy") > F.col("replaced")))


def signed_totals(replaced: DataFrame) -> DataFrame:
    """``copies, pos, neg`` that each part and poll adds to each keyword, or takes away."""

    def booked(copy: str, sign: int) -> Column:
        counts = [F.lit(sign), F.col(f"{copy}.pos") * sign, F.col(f"{copy}.neg") * sign]
        row = lambda t: F.struct(t["topic"].alias("topic"), *[c.cast("long").alias(n) for c, n in zip(counts, COUNTS)])
        return F.transform(F.coalesce(f"{copy}.topics", F.array().cast("array<struct<position: int, topic: string>>")), row)

    each = replaced.select("part", "poll_id", F.inline(F.concat(booked("copy", 1), booked("replaced", -1))))
    return each.groupBy("part", "poll_id", "topic").agg(*[F.sum(c).alias(c) for c in COUNTS])


def changes_batch_fn(
    keywords: DataFrame, lexicon: InlineLexicon | DataFrame, base: str
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that keeps the tables under ``base``; a batch that runs again replaces its own rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long")
        copies = scored_fetches(batch, keywords, lexicon)
        before = touched_parts(batch, f"{base}/copies", COPIES_SCHEMA, batch_id)
        if before is not None:
            # A poll whose rows come in several batches may bring a post again.
            copies = copies.union(newest_parts(before).select(copies.columns)).dropDuplicates(["post_id", "poll_id"])
        replaced = replacements(copies).withColumn("part", part_of()).persist()
        try:
            stored = replaced.drop("replaced").withColumn("batch_id", number)
            overwrite_partitions(stored, f"{base}/copies", ["part", "batch_id"])
            overwrite_partitions(signed_totals(replaced).withColumn("batch_id", number), f"{base}/changes", ["part", "batch_id"])
        finally:
            replaced.unpersist()

    return run


def read_changes(spark: SparkSession, base: str) -> DataFrame:
    """The polls that changed a keyword's totals, and by how much: ``poll_id, topic, copies, pos, neg``."""
    changes = newest_parts(spark.read.schema(CHANGES_SCHEMA).parquet(f"{base}/changes"))
    summed = changes.groupBy("poll_id", "topic").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return summed.where(" or ".join(f"{c} <> 0" for c in COUNTS))


def current_totals(spark: SparkSession, base: str) -> DataFrame:
    """The keywords' totals after all that has landed: ``topic, copies, pos, neg``."""
    totals = read_changes(spark, base).groupBy("topic").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return totals.where("copies <> 0")
