"""Totals over routed, scored copies of posts.

The input of every function here is one row per routed copy, with at least
``topic, position, post_id, pos, neg`` (see ``plans.sentiment``).  Sums are
planned as partial and final aggregates, so each task sends about one row per
group and a hot keyword or account causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.time import utc_date, utc_hour
from topicpulse.operators.ranking import top_k_per_group


def topic_totals(copies: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``pos`` and ``neg`` summed per topic (and the extra ``by`` columns)."""
    keys = [*(by or []), "topic"]
    return copies.groupBy(*keys).agg(
        F.sum("pos").cast("long").alias("pos"), F.sum("neg").cast("long").alias("neg")
    )


def topic_totals_with_copies(copies: DataFrame, by: list[str] | None = None) -> DataFrame:
    keys = [*(by or []), "topic"]
    return copies.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("pos").cast("long").alias("pos"),
        F.sum("neg").cast("long").alias("neg"),
    )


def author_sentiment(copies: DataFrame) -> DataFrame:
    """Copies and sums per (topic, author); posts without an author are left out."""
    return topic_totals_with_copies(copies.where(F.col("author").isNotNull()), by=["author"]).select(
        "topic", "author", "copies", "pos", "neg"
    )


def hourly_topic_sentiment(copies: DataFrame) -> DataFrame:
    """Copies and sums per topic and UTC hour of post creation."""
    return (
        copies.withColumn("hour", utc_hour("created_at"))
        .groupBy("topic", "hour")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sum("pos").cast("long").alias("pos"),
            F.sum("neg").cast("long").alias("neg"),
        )
    )


def daily_topic_trend(copies: DataFrame, days: int = 7) -> DataFrame:
    """Per topic and UTC creation day: copies, sums, net score and trailing ``days``-day figures.

    ``net`` is ``pos - neg``.  The trailing figures cover the day and the
    ``days - 1`` calendar days before it; a day without copies adds nothing,
    and ``net_7d_mean`` divides the trailing net by ``days``, so quiet days
    pull the mean towards zero.  The window runs over the daily totals, one
    row per (topic, day), so a busy keyword's group is its number of days,
    never its copies.
    """
    daily = (
        copies.withColumn("day", utc_date("created_at"))
        .groupBy("topic", "day")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sum("pos").cast("long").alias("pos"),
            F.sum("neg").cast("long").alias("neg"),
        )
        .withColumn("net", (F.col("pos") - F.col("neg")).cast("long"))
    )
    trailing = Window.partitionBy("topic").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "topic",
        "day",
        "copies",
        "pos",
        "neg",
        "net",
        F.sum("copies").over(trailing).cast("long").alias("copies_7d"),
        F.sum("net").over(trailing).cast("long").alias("net_7d"),
        (F.sum("net").over(trailing) / F.lit(float(days))).alias("net_7d_mean"),
    )


def share_of_voice(copies: DataFrame) -> DataFrame:
    """Per UTC creation day and topic: copies and the topic's share of that day's copies.

    The share's denominator is a window over the daily totals, one row per
    (day, topic), so a busy day's group is its number of topics.
    """
    daily = (
        copies.withColumn("day", utc_date("created_at"))
        .groupBy("day", "topic")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    day_total = F.sum("copies").over(Window.partitionBy("day"))
    return daily.select(
        "day", "topic", "copies", (F.col("copies").cast("double") / day_total.cast("double")).alias("share")
    )


def zero_score_share(copies: DataFrame) -> DataFrame:
    """Per topic: copies, copies with no hit at all, and their share."""
    zero = (F.col("pos") == 0) & (F.col("neg") == 0)
    return (
        copies.groupBy("topic")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_if(zero).alias("zero_copies"))
        .withColumn("share", F.col("zero_copies").cast("double") / F.col("copies").cast("double"))
    )


def top_authors(copies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most routed copies per topic (ties: author ascending)."""
    per_author = (
        copies.where(F.col("author").isNotNull())
        .groupBy("topic", "author")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    ranked = top_k_per_group(
        per_author, ["topic"], [F.col("copies").desc(), F.col("author").asc()], k, ["author"]
    )
    return ranked.select("topic", "rank", "author", "copies")


def top_words(hits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` lexicon words with the most hits per topic (ties: word ascending).

    ``hits`` has one row per token hit with ``topic, word, polarity``.
    """
    per_word = hits.groupBy("topic", "word", "polarity").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_k_per_group(
        per_word, ["topic"], [F.col("hits").desc(), F.col("word").asc()], k, ["word"]
    )
    return ranked.select("topic", "rank", "word", "polarity", "hits")
