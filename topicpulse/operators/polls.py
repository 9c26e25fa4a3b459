"""Operators over search polls and the posts they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.time import seconds_between, utc_date
from topicpulse.operators.ranking import nearest_rank_quantiles, running_max_before
from topicpulse.operators.sizing import maybe_broadcast


def poll_health_daily(polls: DataFrame, posts: DataFrame) -> DataFrame:
    """Per (UTC day of started_at, query): poll outcomes, landed rows and distinct posts."""
    dated = polls.select("poll_id", "query_id", "status", utc_date("started_at").alias("day"))
    outcomes = dated.groupBy("day", "query_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "rate_limited").alias("rate_limited"),
        F.count_if(F.col("status") == "error").alias("errors"),
    )
    landed = (
        posts.select("poll_id", "post_id")
        .join(maybe_broadcast(dated.select("poll_id", "day", "query_id")), "poll_id")
        .groupBy("day", "query_id")
        .agg(F.count(F.lit(1)).alias("landed_rows"), F.count_distinct("post_id").alias("distinct_posts"))
    )
    return (
        outcomes.join(landed, ["day", "query_id"], "left")
        .withColumn("landed_rows", F.coalesce("landed_rows", F.lit(0)).cast("long"))
        .withColumn("distinct_posts", F.coalesce("distinct_posts", F.lit(0)).cast("long"))
    )


def refetch_overlap(polls: DataFrame, posts: DataFrame) -> DataFrame:
    """Per poll: landed rows, distinct posts, and how many of them an earlier poll returned.

    Polls are ordered by (started_at, poll_id).  A post is seen before in a
    poll when its first poll in that order is an earlier one; the first poll
    of each post is a per-post minimum, so no poll is compared with another.
    """
    order = polls.select("poll_id", "query_id", F.struct("started_at", "poll_id").alias("_ord"))
    rows = posts.select("poll_id", "post_id").join(maybe_broadcast(order), "poll_id")
    per_poll_post = rows.groupBy("poll_id", "query_id", "post_id", "_ord").agg(F.count(F.lit(1)).alias("_n"))
    first = per_poll_post.groupBy("post_id").agg(F.min("_ord").alias("_first"))
    marked = per_poll_post.join(first, "post_id").withColumn("_seen", F.col("_ord") > F.col("_first"))
    return marked.groupBy("poll_id", "query_id").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_posts"),
        F.count_if("_seen").alias("seen_before"),
    )


def round_cursors(polls: DataFrame, posts: DataFrame, query_id: int, lang: str = "en") -> DataFrame:
    """Rounds of one query and the cursor each starts from.

    Rounds are the query's ``ok`` polls in poll_id order.  ``cursor`` is the
    largest ``lang`` post_id among rows of earlier rounds (0 for the first);
    ``round_max`` is the round's own largest ``lang`` post_id.
    """
    rounds = polls.where((F.col("query_id") == F.lit(query_id)) & (F.col("status") == "ok")).select(
        "poll_id"
    )
    maxima = (
        posts.where(F.col("lang") == F.lit(lang))
        .select("poll_id", "post_id")
        .join(maybe_broadcast(rounds), "poll_id")
        .groupBy("poll_id")
        .agg(F.max("post_id").alias("round_max"))
    )
    per_round = rounds.join(maxima, "poll_id", "left").withColumn("_q", F.lit(query_id))
    carried = running_max_before(per_round, ["_q"], "poll_id", "round_max", "cursor")
    return carried.select(
        "poll_id", F.coalesce("cursor", F.lit(0)).cast("long").alias("cursor"), "round_max"
    )


def straggler_posts(polls: DataFrame, posts: DataFrame, query_id: int, lang: str = "en") -> DataFrame:
    """New posts a max-id cursor would drop: id at or below the cursor, never returned before."""
    cursors = round_cursors(polls, posts, query_id, lang)
    in_rounds = posts.select("post_id", "poll_id", "lang", "created_at").join(
        cursors.select("poll_id", "cursor"), "poll_id"
    )
    first_round = in_rounds.groupBy("post_id").agg(F.min("poll_id").alias("_first"))
    candidates = in_rounds.where(F.col("lang") == F.lit(lang)).join(first_round, "post_id")
    return (
        candidates.where((F.col("poll_id") == F.col("_first")) & (F.col("post_id") <= F.col("cursor")))
        .select("post_id", "poll_id", "cursor", "created_at")
        .distinct()
    )


def fetch_delay_quantiles(polls: DataFrame, posts: DataFrame) -> DataFrame:
    """Per query: posts, nearest-rank p50/p90/p99 and the maximum of the first-fetch delay.

    A post belongs to the query of the poll that first fetched it (least
    fetched_at, then least poll_id); its delay is the seconds from creation
    to that fetch.
    """
    first = posts.groupBy("post_id").agg(
        F.min_by(F.struct("poll_id", "created_at", "fetched_at"), F.struct("fetched_at", "poll_id")).alias("_f")
    )
    delays = first.select(
        "post_id",
        F.col("_f.poll_id").alias("poll_id"),
        seconds_between("_f.created_at", "_f.fetched_at").alias("delay"),
    ).join(maybe_broadcast(polls.select("poll_id", "query_id")), "poll_id")
    quantiles = nearest_rank_quantiles(delays, ["query_id"], "delay", [50, 90, 99])
    counts = delays.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("posts"), F.max("delay").alias("max_delay")
    )
    return counts.join(quantiles, "query_id").select(
        "query_id",
        "posts",
        F.col("p50").cast("double").alias("p50"),
        F.col("p90").cast("double").alias("p90"),
        F.col("p99").cast("double").alias("p99"),
        "max_delay",
    )
