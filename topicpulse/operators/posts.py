"""Post selection, cursors and per-post history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.time import utc_date

POST_FIELDS = ("post_id", "author", "lang", "text")


def post_scan(posts: DataFrame) -> DataFrame:
    """The fields the jobs use, values unchanged and repeats kept."""
    return posts.select(*POST_FIELDS)


def english_posts(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Rows in language ``lang`` (exact match) that have text.

    Rows sharing a ``post_id`` are copies of one post fetched by several
    polls; callers keep one per ``post_id`` after narrowing their columns, so
    the text itself is not shuffled.
    """
    return posts.where((F.col("lang") == F.lit(lang)) & F.col("text").isNotNull())


def _newest_key() -> Column:
    """Fetch order as one comparable value: greatest fetched_at, then greatest poll_id."""
    return F.struct("fetched_at", "poll_id")


def latest_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key``: the row of the latest fetch.

    ``df`` must carry ``fetched_at`` and ``poll_id``.  The pick is an
    aggregate, so it combines map-side: a post fetched by a great many polls
    reaches the shuffle as one row per map task, never as one large group.
    """
    others = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*others), _newest_key()).alias("_l"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_l.{c}").alias(c) for c in df.columns])


def latest_copy_rows(df: DataFrame, key: list[str], sub: list[str]) -> DataFrame:
    """Rows of the latest fetch of each ``key``, one per ``sub`` value.

    ``df`` may hold several rows per fetch (one per routed keyword, say); all
    rows of the latest fetch are kept, once per ``sub``, and rows whose
    ``sub`` is null mark a fetch that produced nothing and are dropped.

    Each (key, sub) first keeps its newest row with a map-side-combining
    aggregate; a window over what is left, a few rows per key, then keeps the
    sub values present in the key's newest fetch.
    """
    others = [c for c in df.columns if c not in key and c not in sub]
    per_sub = df.groupBy(*key, *sub).agg(
        F.max_by(F.struct(*others), _newest_key()).alias("_l"), F.max(_newest_key()).alias("_fetch")
    )
    newest = F.max("_fetch").over(Window.partitionBy(*key))
    kept = per_sub.withColumn("_newest", newest).where(F.col("_fetch") == F.col("_newest"))
    for c in sub:
        kept = kept.where(F.col(c).isNotNull())
    return kept.select(*[F.col(c) if c in key or c in sub else F.col(f"_l.{c}").alias(c) for c in df.columns])


def lang_filter(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Rows whose lang equals ``lang`` exactly; null never matches."""
    return posts.where(F.col("lang") == F.lit(lang)).select("post_id", "lang")


def since_id_filter(posts: DataFrame, since_id: int = 0) -> DataFrame:
    """Rows with ``post_id > since_id``; a cursor of 0 keeps every row."""
    kept = posts if since_id == 0 else posts.where(F.col("post_id") > F.lit(since_id))
    return kept.select("post_id", "poll_id")


def max_id_cursor(posts: DataFrame, previous: int = 0, lang: str = "en") -> DataFrame:
    """The next cursor: the greater of ``previous`` and the largest id in ``lang``.

    It never falls below ``previous`` and is ``previous`` when no row qualifies.
    """
    top = F.max(F.when(F.col("lang") == F.lit(lang), F.col("post_id")))
    return posts.agg(
        F.greatest(F.coalesce(top, F.lit(previous)), F.lit(previous))
        .cast("long")
        .alias("max_id")
    )


def post_dedupe(posts: DataFrame) -> DataFrame:
    """One row per post_id with the latest fetch's fields and the fetch history.

    author, lang, text and created_at come from the row with the latest
    fetched_at (ties: greatest poll_id).  Each post's group is only the copies
    of one post, so the shuffle on post_id is not skewed.
    """
    latest = F.max_by(
        F.struct("author", "lang", "text", "created_at"),
        F.struct("fetched_at", "poll_id"),
    )
    return posts.groupBy("post_id").agg(
        latest.alias("_l"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("poll_id").alias("polls"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        "post_id",
        "_l.author",
        "_l.lang",
        "_l.text",
        "_l.created_at",
        "first_fetched_at",
        "last_fetched_at",
        "polls",
        "rows",
    )


def daily_volume_by_lang(posts: DataFrame) -> DataFrame:
    """Distinct posts and landed rows per UTC creation day and language."""
    return posts.groupBy(utc_date("created_at").alias("day"), "lang").agg(
        F.count_distinct("post_id").alias("posts"), F.count(F.lit(1)).alias("rows")
    )
