"""Sentiment of posts without listed words, learned from posts that the word lists score clearly."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import lowered, tokens
from topicpulse.operators.lexicon import InlineLexicon
from topicpulse.operators.scoring import score

CLEAR_MARGIN = 2
FEATURES = 1 << 18
# A word's form without marks around it, so "late!" and "late" are one feature.
EDGES = r"^[^\p{L}\p{N}#@]+|[^\p{L}\p{N}]+$"


def _with_features(df: DataFrame) -> DataFrame:
    """Add hashed ``features`` of ``words``: whether each word occurs, not how often."""
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features").transform(df)


def _bare(words: Column) -> Column:
    return F.array_remove(F.array_distinct(F.transform(words, lambda w: F.regexp_replace(w, EDGES, ""))), "")


def word_sets(posts: DataFrame, lexicon: InlineLexicon | DataFrame) -> DataFrame:
    """``post_id, pos, neg, words``: listed hits, and the distinct words that the lists don't have."""
    scored = score(posts.select("post_id", "text"), lexicon, key=["post_id"]).withColumn("_lower", lowered("text"))
    if isinstance(lexicon, InlineLexicon):
        other = F.expr(f"filter(split(_lower, ' ', -1), t -> not {lexicon.member('t')})")
        return scored.select("post_id", "pos", "neg", _bare(other).alias("words"))
    each = scored.select("post_id", F.explode(F.array_distinct(tokens("_lower"))).alias("word"))
    other = each.join(lexicon, "word", "left_anti").groupBy("post_id").agg(F.collect_list("word").alias("_words"))
    joined = scored.join(other, "post_id", "left")
    return joined.select("post_id", "pos", "neg", _bare(F.coalesce("_words", F.array().cast("array<string>"))).alias("words"))


def fit(sets: DataFrame) -> LogisticRegressionModel | None:
    """Learn from posts with CLEAR_MARGIN more hits on one side; None unless both sides have some.

    Posts with the same words (reposts, automated accounts) are learned from
    once, and both sides weigh the same however many posts they have.
    """
    clear = sets.where(F.abs(F.col("pos") - F.col("neg")) >= CLEAR_MARGIN).where(F.size("words") > 0)
    labelled = clear.select(F.array_sort("words").alias("words"), (F.col("pos") > F.col("neg")).cast("double").alias("label"))
    examples = labelled.groupBy(F.xxhash64("words"), "label").agg(F.first("words").alias("words"))
    sides = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(sides) < 2:
        return None
    weight = F.when(F.col("label") == 1, F.lit(0.5 / sides[1.0])).otherwise(F.lit(0.5 / sides[0.0])) * sum(sides.values())
    learner = LogisticRegression(regParam=0.01, maxIter=50, weightCol="weight")
    return learner.fit(_with_features(examples.withColumn("weight", weight)))


def positive_share(sets: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """``sets`` with ``positive``, the learned probability from 0 to 1; one half where nothing is known."""
    if model is None:
        return sets.withColumn("positive", F.lit(0.5))
    found = model.transform(_with_features(sets))
    known = F.when(F.size("words") > 0, vector_to_array("probability")[1])
    return found.select(*sets.columns, F.coalesce(known, F.lit(0.5)).alias("positive"))
