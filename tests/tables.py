"""Small hand-made table sets for rule-by-rule tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from topicpulse.schemas import KEYWORD_QUERIES, POSTS, SEARCH_POLLS, SENTIMENT_LOG, TOPIC_LOG, WORD_LISTS

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)

# Made-up posts for the test, each pinning one routing or scoring rule.
GOLDEN_POSTS = [
    (1, "ann", "en", "my cat is good"),
    (2, "bo", "en", "GOOD dog good Dog bad"),
    (3, "cy", "en", "cat and dog love love"),
    (4, "di", "en", "education is great!"),
    (5, "ed", "fr", "cat good"),
    (6, "flo", "en", "good bird"),
    (7, "gus", "en", "not good  cat envious "),
    (8, "hal", "en", "dog good\nlove\tgreat a+"),
    (9, "ivy", "en", "fish"),
    (10, "jo", "en", None),
]
GOLDEN_QUERY = "cat OR dog OR fish OR Bird"
POSITIVE = ["good", "great", "love", "a+", "envious"]
NEGATIVE = ["bad", "envious"]


def write_tables(
    spark: SparkSession,
    folder: str,
    posts=None,
    query: str = GOLDEN_QUERY,
    positive=None,
    negative=None,
    polls=None,
    topic_log=None,
    sentiment_log=None,
) -> str:
    """Write a table set to ``folder`` and return it."""
    posts = GOLDEN_POSTS if posts is None else posts
    post_rows = []
    for p in posts:
        post_id, author, lang, text = p[:4]
        poll_id = p[4] if len(p) > 4 else 1
        fetched = p[5] if len(p) > 5 else T0 + dt.timedelta(minutes=poll_id)
        post_rows.append((post_id, poll_id, author, lang, text, T0, fetched))
    spark.createDataFrame(post_rows, POSTS).write.parquet(f"{folder}/posts.parquet")
    spark.createDataFrame([(1, query, "en", T0)], KEYWORD_QUERIES).write.parquet(f"{folder}/keyword_queries.parquet")
    lines = [("positive", i + 1, w) for i, w in enumerate(POSITIVE if positive is None else positive)]
    lines += [("negative", i + 1, w) for i, w in enumerate(NEGATIVE if negative is None else negative)]
    spark.createDataFrame(lines, WORD_LISTS).write.parquet(f"{folder}/word_lists.parquet")
    poll_ids = sorted({r[1] for r in post_rows}) or [1]
    polls = polls or [(pid, 1, T0 + dt.timedelta(minutes=pid), None, "ok", 200, None) for pid in poll_ids]
    spark.createDataFrame(polls, SEARCH_POLLS).write.parquet(f"{folder}/search_polls.parquet")
    spark.createDataFrame(topic_log or [], TOPIC_LOG).write.parquet(f"{folder}/topic_log.parquet")
    spark.createDataFrame(sentiment_log or [], SENTIMENT_LOG).write.parquet(f"{folder}/sentiment_log.parquet")
    return folder
