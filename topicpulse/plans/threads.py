"""Jobs that read posts together: conversation threads, reposts and words that posts share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.text import lowered, tokens
from topicpulse.operators.groups import components
from topicpulse.operators.lexicon import InlineLexicon
from topicpulse.operators.posts import english_posts, latest_rows
from topicpulse.operators.scoring import score
from topicpulse.plans.inputs import DEFAULT_QUERY, Inputs
from topicpulse.plans.sentiment import ROW_KEY, scored_copies
from topicpulse.plans.text import FETCH_KEY, latest_posts
from topicpulse.workspace import saved


def linked_groups(src: Inputs, kind: str) -> DataFrame:
    """``post_id`` and ``group_id``, the smallest id that links of one kind lead to."""
    links = src.table("post_links").where(F.col("kind") == F.lit(kind)).select("post_id", "target_id")
    return components(links).select(F.col("id").alias("post_id"), F.col("component").alias("group_id"))


def thread_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, authors, time span and word totals of each conversation thread.

    A thread is all that reply links tie together, also through posts that were
    never fetched. Threads without any fetched English post are left out.
    """
    src = Inputs(spark, tables_dir)
    rows = english_posts(src.posts).select(*FETCH_KEY, "author", "created_at", "text")
    posts = latest_rows(score(rows, src.scoring_lexicon(), key=ROW_KEY).drop("text"), ["post_id"])
    return posts.join(linked_groups(src, "reply"), "post_id").groupBy(F.col("group_id").alias("thread_id")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("author").alias("authors"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
    )


def repost_discounted_sentiment(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    """Totals per keyword with a post and its reposts counted once, by the smallest routed id among them."""
    src = Inputs(spark, tables_dir)
    copies = scored_copies(src.posts, src.keywords(query_id), src.scoring_lexicon())
    grouped = copies.join(linked_groups(src, "repost"), "post_id", "left").groupBy(
        "topic", "position", F.coalesce("group_id", "post_id").alias("group_id")
    )
    originals = grouped.agg(F.count(F.lit(1)).alias("copies"), F.min_by(F.struct("pos", "neg"), "post_id").alias("first"))
    return originals.groupBy("topic").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("originals"),
        F.sum("first.pos").alias("pos"),
        F.sum("first.neg").alias("neg"),
    )


def lexicon_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words outside the word lists, with the positive and negative posts that hold them.

    ``lean`` compares the shares of positive and negative posts with the word,
    each with one post added; above 1 the word leans towards positive posts.
    """
    src = Inputs(spark, tables_dir)
    lexicon = src.scoring_lexicon()
    scored = score(latest_posts(src), lexicon, key=["post_id"]).where("pos <> neg")
    sided = saved(scored.select((F.col("pos") > F.col("neg")).alias("positive"), lowered("text").alias("lower")))
    positive, negative = sided.agg(F.count_if("positive"), F.count_if(~F.col("positive"))).first()
    words = sided.select("positive", F.explode(F.array_distinct(tokens("lower"))).alias("word")).where("word <> ''")
    if isinstance(lexicon, InlineLexicon):
        words = words.where(~lexicon.is_entry("word"))
    else:
        words = words.join(lexicon, "word", "left_anti")
    counts = words.groupBy("word").agg(
        F.count_if("positive").alias("pos_posts"), F.count_if(~F.col("positive")).alias("neg_posts")
    )
    share = lambda posts, total: (F.col(posts) + 1) / F.lit(total + 1)
    return counts.withColumn("lean", share("pos_posts", positive) / share("neg_posts", negative))
