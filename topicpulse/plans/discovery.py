"""Jobs that find what to track next: trending words, influential accounts and unlisted sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.time import utc_date
from topicpulse.operators import learned
from topicpulse.operators.influence import influence
from topicpulse.operators.posts import english_posts, latest_rows
from topicpulse.operators.sizing import small_tasks
from topicpulse.operators.trends import trending
from topicpulse.plans.inputs import Inputs
from topicpulse.plans.text import FETCH_KEY, latest_posts
from topicpulse.workspace import saved


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's 20 words that far more accounts use than in the week before."""
    posts = Inputs(spark, tables_dir).posts
    rows = english_posts(posts).select(*FETCH_KEY, "author", "text", "created_at")
    with small_tasks(posts):
        return trending(latest_rows(rows, ["post_id"]).withColumn("day", utc_date("created_at")))


def account_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's share of attention, from who answers and reposts whom.

    Only links between fetched English posts of two known accounts count.
    """
    src = Inputs(spark, tables_dir)
    rows = english_posts(src.posts).select(*FETCH_KEY, "author")
    authors = saved(latest_rows(rows, ["post_id"]).where("author is not null").select("post_id", "author"))
    links = src.table("post_links").select("post_id", "kind", "target_id").distinct()
    from_account = links.join(authors, "post_id").groupBy(F.col("author").alias("source"), "target_id").agg(F.count("*").alias("n"))
    targets = authors.select(F.col("post_id").alias("target_id"), F.col("author").alias("target"))
    pairs = from_account.join(targets, "target_id").where("source <> target").groupBy("source", "target").agg(F.sum("n").alias("n"))
    return influence(authors.select("author").distinct(), pairs).withColumnRenamed("account", "author")


def learned_post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``positive``, from 0 to 1, for every English post without any listed word.

    The words beside the listed ones decide. Their weights are learned from posts
    that the word lists score clearly. Posts without any known word get one half.
    """
    src = Inputs(spark, tables_dir)
    sets = saved(learned.word_sets(latest_posts(src), src.scoring_lexicon()))
    unlisted = sets.where("pos = 0 and neg = 0")
    return learned.positive_share(unlisted, learned.fit(sets)).select("post_id", "positive")
