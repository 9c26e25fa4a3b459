"""Token-level jobs: tokens, lexicon matches, per-post scores and word statistics.

Each job works on English posts with text, one per post_id: the latest
fetch stands for the post.  Where the output is smaller than the text
(scores, hits), rows are scored where they are read and the latest fetch is
chosen afterwards over small columns, so the text is not shuffled.  Jobs that
return the text itself choose the latest fetch first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.text import lowered, tokens
from topicpulse.operators import approx, totals
from topicpulse.operators.lexicon import InlineLexicon
from topicpulse.operators.posts import english_posts, latest_copy_rows, latest_rows
from topicpulse.operators.routing import LOWER, route, with_lower
from topicpulse.operators.scoring import score, with_matched_words
from topicpulse.operators.scoring import tokenize as split_tokens
from topicpulse.plans.inputs import DEFAULT_QUERY, Inputs

FETCH_KEY = ["post_id", "poll_id", "fetched_at"]
HIT = ["post_id", "tpos", "token", "word"]


def latest_posts(src: Inputs) -> DataFrame:
    """``post_id, text`` of the latest English fetch with text of every post."""
    en = english_posts(src.posts).select(*FETCH_KEY, "text")
    return latest_rows(en, ["post_id"]).select("post_id", "text")


def latest_hits(src: Inputs, lexicon: InlineLexicon | DataFrame) -> DataFrame:
    """Token hits of every post's latest fetch: ``post_id, tpos, token, word, polarity``.

    Each row's hits are found where it is read and kept as a small array, and the
    latest fetch is chosen over these. With a lexicon too large to embed, the
    latest texts are chosen first and their tokens joined to it.
    """
    if not isinstance(lexicon, InlineLexicon):
        each = latest_posts(src).select("post_id", F.posexplode(tokens("text")).alias("tpos", "token"))
        return each.withColumn("word", lowered("token")).join(lexicon, "word").select(*HIT, "polarity")
    rows = english_posts(src.posts).select(*FETCH_KEY, lexicon.hits("text").alias("hits"))
    hits = latest_rows(rows, ["post_id"]).select("post_id", F.inline("hits"))
    return hits.withColumn("polarity", lexicon.polarity_of("word"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered non-empty tokens of each post and their lower-case lookup form."""
    return split_tokens(latest_posts(Inputs(spark, tables_dir)))


def lexicon_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that hit the lexicon, with their polarity, one row per (post_id, position)."""
    src = Inputs(spark, tables_dir)
    return latest_hits(src, src.scoring_lexicon()).select(
        "post_id", F.col("tpos").alias("position"), "token", "polarity"
    )


def post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative hit counts of every post: ``post_id, pos, neg``."""
    src = Inputs(spark, tables_dir)
    rows = english_posts(src.posts).select(*FETCH_KEY, "text")
    scored = score(rows, src.scoring_lexicon(), key=["post_id", "poll_id"]).drop("text")
    return latest_rows(scored, ["post_id"]).select("post_id", "pos", "neg")


def lexicon_coverage_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: posts, tokens, positive and negative hits, and the share of tokens that hit.

    Every language is scored with the same word lists, so a low share shows
    where the lists under-count.  A post is one post_id, taken from its latest
    fetch among rows with a language and text; tokens are the non-empty
    space-separated pieces.  ``hit_share`` is null for a language without tokens.
    """
    src = Inputs(spark, tables_dir)
    rows = src.posts.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(*FETCH_KEY, "lang", "text")
    counted = rows.withColumn("tokens", F.size(F.filter(tokens("text"), lambda t: t != F.lit(""))).cast("long"))
    scored = score(counted, src.scoring_lexicon(), key=["post_id", "poll_id"]).drop("text")
    per_lang = latest_rows(scored, ["post_id"]).groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("tokens").cast("long").alias("tokens"),
        F.sum("pos").cast("long").alias("pos"),
        F.sum("neg").cast("long").alias("neg"),
    )
    return per_lang.withColumn(
        "hit_share", F.try_divide((F.col("pos") + F.col("neg")).cast("double"), F.col("tokens").cast("double"))
    )


def _trace(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    scored = with_matched_words(score(posts, lexicon, key=["post_id"]), lexicon, key=["post_id"])
    return scored.select("post_id", "text", "words", "pos", "neg")


def score_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's text, its hitting tokens in order and original case, and both counts."""
    src = Inputs(spark, tables_dir)
    return _trace(latest_posts(src), src.scoring_lexicon())


def sampled_score_trace(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Score traces of a Bernoulli sample of posts, reproducible for a seed.

    Each post is kept by a hash of its id and the seed, so the sample does not
    depend on partitioning or on which fetch of a post is read, and the
    sample is taken before any shuffle.
    """
    src = Inputs(spark, tables_dir)
    threshold = int(fraction * (1 << 62))
    keep = F.pmod(F.xxhash64(F.col("post_id"), F.lit(seed)), F.lit(1 << 62)) < F.lit(threshold)
    en = english_posts(src.posts).where(keep).select(*FETCH_KEY, "text")
    return _trace(latest_rows(en, ["post_id"]).select("post_id", "text"), src.scoring_lexicon())


def word_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and distinct posts per lexicon word, over all English posts."""
    src = Inputs(spark, tables_dir)
    hits = latest_hits(src, src.scoring_lexicon())
    return hits.groupBy("word", "polarity").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("post_id").alias("posts")
    )


def unmatched_lexicon_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged entries that equal no token's lower-case form in any English post."""
    src = Inputs(spark, tables_dir)
    seen = latest_hits(src, src.scoring_lexicon()).select("word").distinct()
    return src.lexicon().join(seen, "word", "left_anti").select("word", "polarity")


def top_words_per_topic(
    spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY, k: int = 20
) -> DataFrame:
    """The ``k`` most frequent lexicon words in each keyword's routed copies."""
    src = Inputs(spark, tables_dir)
    lexicon, keywords = src.scoring_lexicon(), src.keywords(query_id)
    if isinstance(lexicon, InlineLexicon):
        en = with_lower(english_posts(src.posts).select(*FETCH_KEY, "text")).withColumn("hits", lexicon.hits("text"))
        routed = route(en, keywords, keep_unrouted=True).drop(LOWER, "text")
        copies = latest_copy_rows(routed, ["post_id"], ["position"])
        hits = copies.select("topic", F.inline("hits")).withColumn("polarity", lexicon.polarity_of("word"))
    else:
        routed = route(with_lower(latest_posts(src)), keywords)
        hits = routed.select("topic", F.explode(tokens(LOWER)).alias("word")).join(lexicon, "word")
    return totals.top_words(hits.select("topic", "word", "polarity"), k)


def approx_top_words(spark: SparkSession, tables_dir: str, support: float = 0.0075) -> DataFrame:
    """Heavy-hitter lexicon words with estimated hit counts.

    Words at or above 1% of all hits are always reported and words below 0.5%
    never are: the reporting threshold sits between them, and the sketch's
    error is far below the gap.
    """
    src = Inputs(spark, tables_dir)
    hits = latest_hits(src, src.scoring_lexicon()).select("word")
    return approx.heavy_hitters(hits, "word", support, "approx_hits")


def approx_distinct_authors(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    """Estimated distinct authors per keyword (null authors left out)."""
    from topicpulse.plans.sentiment import routed_copies

    src = Inputs(spark, tables_dir)
    copies = routed_copies(src.posts, src.keywords(query_id), extra=("author",))
    return approx.approx_distinct(copies, ["topic"], "author", "approx_authors")


def approx_score_quantiles(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    """Per-keyword 50th, 90th and 99th percentiles of pos and neg per routed copy."""
    from topicpulse.plans.sentiment import scored_copies

    src = Inputs(spark, tables_dir)
    copies = scored_copies(src.posts, src.keywords(query_id), src.scoring_lexicon())
    return approx.approx_quantiles(copies, ["topic"], ["pos", "neg"], [50, 90, 99])
