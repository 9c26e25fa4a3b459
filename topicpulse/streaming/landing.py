"""Landing jobs: clean typed tables from raw landings, with quarantines.

Each batch's clean rows and quarantined rows are written to the batch's own
partitions with a dynamic overwrite, so a restarted stream that re-runs a
batch lands nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.text import decode_utf8, is_valid_utf8
from topicpulse.operators.logs import RECORD_KEY
from topicpulse.operators.sizing import maybe_broadcast
from topicpulse.sinks.tables import IDS_A_DAY, newest_parts, overwrite_partitions, part_of, touched_parts
from topicpulse.streaming.waiting import with_landed_polls

CLEAN_LOG_SCHEMA = "partition int, offset long, text string, ts timestamp, topic string, batch_id long"
QUARANTINE_LOG_SCHEMA = (
    "topic string, partition int, offset long, value binary, ts timestamp, reason string, batch_id long"
)


def split_log_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean decoded records and quarantined ones (reason ``null`` or ``invalid_utf8``).

    The batch has each record once: the stream drops archived repeats.
    """
    records = batch.select(*RECORD_KEY, "value", F.col("timestamp").alias("ts"))
    reason = F.when(F.col("value").isNull(), F.lit("null")).when(~is_valid_utf8("value"), F.lit("invalid_utf8"))
    tagged = records.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).select(
        *RECORD_KEY, decode_utf8("value").alias("text"), "ts"
    )
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def log_landing_fn(clean_table: str, quarantine_table: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        clean, quarantine = split_log_batch(batch)
        bid = F.lit(batch_id).cast("long")
        overwrite_partitions(clean.withColumn("batch_id", bid), clean_table, ["topic", "batch_id"])
        overwrite_partitions(quarantine.withColumn("batch_id", bid), quarantine_table, ["batch_id"])

    return run


def read_clean_log(spark: SparkSession, clean_table: str) -> DataFrame:
    return spark.read.schema(CLEAN_LOG_SCHEMA).parquet(clean_table).select(*RECORD_KEY, "text", "ts")


POSTS_TABLE_SCHEMA = (
    "post_id long, author string, lang string, text string, created_at timestamp, "
    "first_fetched_at timestamp, last_fetched_at timestamp, "
    "latest struct<fetched_at: timestamp, poll_id: long>, part long, batch_id long"
)
POST_POLLS_SCHEMA = "post_id long, poll_id long, batch_id long"


def validate_posts(posts: DataFrame, polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows and quarantined rows (reason ``null_text``, ``null_lang`` or ``unknown_poll``)."""
    known = polls.select("poll_id").distinct().withColumn("_known", F.lit(True))
    tagged = posts.join(maybe_broadcast(known), "poll_id", "left")
    reason = (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("lang").isNull(), F.lit("null_lang"))
        .when(F.col("_known").isNull(), F.lit("unknown_poll"))
    )
    tagged = tagged.withColumn("reason", reason).drop("_known")
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def summarize_posts(valid: DataFrame) -> DataFrame:
    """One row per post_id in the stored layout, from valid landed rows."""
    latest_key = F.struct("fetched_at", "poll_id")
    return valid.groupBy("post_id").agg(
        F.max_by(F.struct("author", "lang", "text", "created_at"), latest_key).alias("_l"),
        F.max(latest_key).alias("latest"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).select(
        "post_id", "_l.author", "_l.lang", "_l.text", "_l.created_at",
        "first_fetched_at", "last_fetched_at", "latest",
    )


def merge_posts(summaries: DataFrame) -> DataFrame:
    """One row per post from summaries of several landings.

    The latest fetch's fields win and fetch times widen, so merging landings
    one by one gives the same table as summarizing them all.
    """
    return summaries.groupBy("post_id").agg(
        F.max_by(F.struct("author", "lang", "text", "created_at"), "latest").alias("_l"),
        F.max("latest").alias("latest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    ).select(
        "post_id", "_l.author", "_l.lang", "_l.text", "_l.created_at",
        "first_fetched_at", "last_fetched_at", "latest",
    )


def posts_landing_fn(polls: Callable[[], DataFrame], base: str, part_ids: int = IDS_A_DAY):
    """``foreachBatch`` function that merges landed posts into the table under ``base``.

    ``polls`` reads the polls anew for each batch. A post that lands before its poll is
    quarantined and waits: once the poll has landed, the post is merged too.  The table
    is cut into parts by ranges of ``part_ids`` post ids (see
    :mod:`topicpulse.sinks.tables`), so a batch that runs again replaces its own rows
    and merges with what earlier batches left.  (post_id, poll_id) pairs live in
    a table of their own, so a post in a great many polls never becomes one large row.
    """
    table = f"{base}/table"

    def run(batch: DataFrame, batch_id: int) -> None:
        bid, part, known = F.lit(batch_id).cast("long"), part_of(ids=part_ids), polls()
        valid, bad = validate_posts(with_landed_polls(batch, known, f"{base}/waiting", batch_id), known)
        overwrite_partitions(bad.withColumn("batch_id", bid), f"{base}/quarantine", ["batch_id"])
        pairs = valid.select("post_id", "poll_id").distinct()
        overwrite_partitions(pairs.withColumn("batch_id", bid), f"{base}/post_polls", ["batch_id"])
        landed = summarize_posts(valid)
        earlier = touched_parts(valid, table, POSTS_TABLE_SCHEMA, batch_id, part)
        if earlier is not None:
            landed = merge_posts(newest_parts(earlier).select(landed.columns).union(landed))
        overwrite_partitions(landed.withColumn("part", part).withColumn("batch_id", bid), table, ["part", "batch_id"])

    return run


def read_posts(spark: SparkSession, base: str) -> DataFrame:
    """The landed posts under ``base``, each with the number of polls that fetched it."""
    pairs = spark.read.schema(POST_POLLS_SCHEMA).parquet(f"{base}/post_polls").select("post_id", "poll_id").distinct()
    return posts_view(newest_parts(spark.read.schema(POSTS_TABLE_SCHEMA).parquet(f"{base}/table")), pairs)


def posts_view(table: DataFrame, post_polls: DataFrame) -> DataFrame:
    """The stored posts with ``polls``, the count of distinct polls that fetched each."""
    polls = post_polls.groupBy("post_id").agg(F.count(F.lit(1)).alias("polls"))
    return table.join(polls, "post_id").select(
        "post_id", "author", "lang", "text", "created_at", "first_fetched_at", "last_fetched_at",
        F.col("polls").cast("long").alias("polls"),
    )


def first_arrivals(posts: DataFrame) -> DataFrame:
    """Each post of a stream once, in the batch in which it first arrives; run in update mode.

    The state holds a post's first row (least fetched_at, then least poll_id)
    and the times of the first and last batch that had it. They are equal only in
    the first batch, so repeats in later ones emit nothing. The pick is an
    aggregate that combines before the shuffle, however often a post repeats.
    """
    first = F.min_by(
        F.struct("poll_id", "fetched_at", "author", "lang", "text", "created_at"), F.struct("fetched_at", "poll_id")
    )
    batch_time = posts.withColumn("_batch", F.current_timestamp())  # the same for all rows of a batch
    picked = batch_time.groupBy("post_id").agg(first.alias("_r"), F.min("_batch").alias("_from"), F.max("_batch").alias("_to"))
    return picked.where("_from = _to").select("post_id", "_r.*")


FIRST_ARRIVAL_SCHEMA = (
    "post_id long, poll_id long, fetched_at timestamp, author string, lang string, text string, "
    "created_at timestamp, batch_id long"
)
