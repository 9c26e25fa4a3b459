"""Keyword sentiment jobs over the landed posts.

The shared plan, :func:`scored_copies`, reads English posts with text, routes
each landed row to the query's keywords, scores it against the lexicon, and
only then keeps one row per (post, keyword), so copies of a post fetched by
several polls count once and only small columns are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.text import format_stamp
from topicpulse.operators import totals
from topicpulse.operators.phrases import score_phrases, with_negations
from topicpulse.operators.posts import english_posts, latest_copy_rows
from topicpulse.operators.routing import LOWER, keyword_pairs, route, with_lower
from topicpulse.operators.scoring import score
from topicpulse.operators.sizing import maybe_broadcast
from topicpulse.plans.inputs import DEFAULT_QUERY, Inputs
from topicpulse.sources.keywords import keyword_table
from topicpulse.workspace import run_dir, saved

# Default processing-time clock for jobs that stamp their output.
DEFAULT_CLOCK = "2026-04-01 00:00:00.120"


ROW_KEY = ["post_id", "poll_id"]
FETCH = ["fetched_at", "poll_id"]


def scored_copies(
    posts: DataFrame,
    keywords: DataFrame,
    lexicon: DataFrame,
    extra: tuple[str, ...] = (),
    post_key: tuple[str, ...] = ("post_id",),
) -> DataFrame:
    """One row per routed copy: ``topic, position, *post_key, *extra, pos, neg``.

    Every landed row is scored and routed where it is read; then, per post,
    only the rows of its latest fetch are kept, one per listed keyword.  The
    shuffle for that choice carries ids, scores and the ``extra`` columns,
    never the text.
    """
    keep = list(dict.fromkeys(["post_id", "poll_id", "fetched_at", *post_key, *extra]))
    en = with_lower(english_posts(posts).select(*keep, "text"))
    scored = score(en, lexicon, key=ROW_KEY, lower_col=LOWER)
    routed = route(scored.drop("text"), keywords, keep_unrouted=True)
    cols = list(dict.fromkeys(["topic", "position", *post_key, *FETCH, *extra, "pos", "neg"]))
    copies = latest_copy_rows(routed.select(*cols), list(post_key), ["position"])
    return copies.select("topic", "position", *post_key, *[c for c in extra if c not in post_key], "pos", "neg")


def routed_copies(posts: DataFrame, keywords: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per routed copy without scores: ``topic, position, post_id, *extra``.

    ``extra`` may name ``text``; only then is the text carried through the
    shuffle that picks each post's latest fetch.
    """
    keep = list(dict.fromkeys(["post_id", "poll_id", "fetched_at", "text", *extra]))
    en = with_lower(english_posts(posts).select(*keep))
    routed = route(en, keywords, keep_unrouted=True)
    cols = list(dict.fromkeys(["topic", "position", "post_id", *FETCH, *extra]))
    return latest_copy_rows(routed.select(*cols), ["post_id"], ["position"]).select(
        "topic", "position", "post_id", *extra
    )


def topic_sentiment(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    """Positive and negative word totals per keyword of one saved query (flagship).

    Columns: ``topic, pos, neg``; one row per keyword with a routed copy.
    """
    src = Inputs(spark, tables_dir)
    copies = scored_copies(src.posts, src.keywords(query_id), src.scoring_lexicon())
    return totals.topic_totals(copies)


def result_rows(
    topic_totals: DataFrame, clock: str | None = DEFAULT_CLOCK, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Format totals as the sink's four strings with one processing-time stamp.

    ``clock`` is a timestamp literal in the session time zone; ``None`` uses
    the current time.  ``keys`` are extra columns kept in front.
    """
    ts = F.current_timestamp() if clock is None else F.to_timestamp(F.lit(clock))
    return topic_totals.select(
        *keys,
        "topic",
        F.col("pos").cast("string").alias("sentimentPos"),
        F.col("neg").cast("string").alias("sentimentNeg"),
        format_stamp(ts).alias("timestamp"),
    )


def result_format(
    spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY, clock: str = DEFAULT_CLOCK
) -> DataFrame:
    """Per-keyword totals as the sink's all-string rows, stamped with ``clock``."""
    return result_rows(topic_sentiment(spark, tables_dir, query_id), clock)


def drop_null_rows(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    """Every keyword left-joined to its totals, with rows holding any null dropped."""
    src = Inputs(spark, tables_dir)
    keywords = src.keywords(query_id).select("topic").distinct()
    joined = keywords.join(topic_sentiment(spark, tables_dir, query_id), "topic", "left")
    return joined.na.drop("any").select("topic", "pos", "neg")


def account_name_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies and totals of the posts that contain an account's name, for every account of any language.

    Names are compared in lower case and, like all keywords, also found inside words.
    """
    src = Inputs(spark, tables_dir)
    names = src.posts.select(F.lower("author").alias("topic")).where("topic <> ''").distinct()
    keywords = saved(names.select(F.col("topic").alias("position"), "topic"))
    return totals.topic_totals_with_copies(scored_copies(src.posts, keywords, src.scoring_lexicon()))


def phrase_sentiment(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    """Copies and totals per keyword with negated entries as entries of their own: ``not good`` is negative.

    ``phrases`` counts the matches of several words.
    """
    src = Inputs(spark, tables_dir)
    rows = with_lower(english_posts(src.posts).select(*ROW_KEY, "fetched_at", "text"))
    scored = score_phrases(rows, with_negations(src.lexicon()), key=ROW_KEY, lower_col=LOWER)
    routed = route(scored.drop("text"), src.keywords(query_id), keep_unrouted=True).drop(LOWER)
    copies = latest_copy_rows(routed, ["post_id"], ["position"])
    return copies.groupBy("topic").agg(F.count("*").alias("copies"), *[F.sum(c).alias(c) for c in ("pos", "neg", "phrases")])


def author_sentiment(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    src = Inputs(spark, tables_dir)
    copies = scored_copies(src.posts, src.keywords(query_id), src.scoring_lexicon(), extra=("author",))
    return totals.author_sentiment(copies)


def hourly_topic_sentiment(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    src = Inputs(spark, tables_dir)
    copies = scored_copies(src.posts, src.keywords(query_id), src.scoring_lexicon(), extra=("created_at",))
    return totals.hourly_topic_sentiment(copies)


def daily_topic_sentiment(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    """Daily keyword trend: per topic and UTC creation day, totals, net score and a trailing 7-day window."""
    src = Inputs(spark, tables_dir)
    copies = scored_copies(src.posts, src.keywords(query_id), src.scoring_lexicon(), extra=("created_at",))
    return totals.daily_topic_trend(copies)


def keyword_share_of_voice(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    """Each keyword's daily share of the query's routed copies, by UTC creation day."""
    src = Inputs(spark, tables_dir)
    copies = routed_copies(src.posts, src.keywords(query_id), extra=("created_at",))
    return totals.share_of_voice(copies)


def zero_score_share(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    src = Inputs(spark, tables_dir)
    copies = scored_copies(src.posts, src.keywords(query_id), src.scoring_lexicon())
    return totals.zero_score_share(copies)


def top_authors_per_topic(
    spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY, k: int = 10
) -> DataFrame:
    src = Inputs(spark, tables_dir)
    copies = routed_copies(src.posts, src.keywords(query_id), extra=("author",))
    return totals.top_authors(copies, k)


def keyword_route(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    """One row per routed copy: ``topic, post_id``."""
    src = Inputs(spark, tables_dir)
    return routed_copies(src.posts, src.keywords(query_id)).select("topic", "post_id")


def keyword_cooccurrence(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    """Posts per pair of distinct keywords mentioned together."""
    src = Inputs(spark, tables_dir)
    routed = routed_copies(src.posts, src.keywords(query_id)).select("post_id", "topic")
    return keyword_pairs(routed)


def all_queries_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies and totals per keyword for every saved query, each over its own polls' posts.

    Posts are tagged with their poll's query, then routed to that query's
    keywords with one join on ``query_id`` plus the substring test; each
    (query, post) counts once, from its latest fetch among that query's polls.
    """
    src = Inputs(spark, tables_dir)
    polls = src.table("search_polls").select("poll_id", "query_id")
    tagged = src.posts.join(maybe_broadcast(polls), "poll_id")
    keywords = keyword_table(src.table("keyword_queries"))
    keep = ["post_id", "poll_id", "fetched_at", "query_id"]
    en = with_lower(english_posts(tagged).select(*keep, "text"))
    scored = score(en, src.scoring_lexicon(), key=ROW_KEY, lower_col=LOWER)
    routed = route(scored.drop("text"), keywords, on=["query_id"], keep_unrouted=True)
    copies = latest_copy_rows(
        routed.select("query_id", "topic", "position", "post_id", *FETCH, "pos", "neg"),
        ["query_id", "post_id"],
        ["position"],
    )
    return totals.topic_totals_with_copies(copies, by=["query_id"]).select(
        "query_id", "topic", "copies", "pos", "neg"
    )


def sentiment_backfill(
    spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY, clock: str = DEFAULT_CLOCK
) -> DataFrame:
    """Per (poll, keyword) totals of one query's archived posts in the sink layout.

    Each poll counts its own fetch of a post, so a post counts once per
    (poll_id, post_id).  Rows with a null are dropped, the rest written to a sink
    table and read back.
    """
    src = Inputs(spark, tables_dir)
    polls = src.table("search_polls").where(F.col("query_id") == F.lit(query_id)).select("poll_id")
    mine = src.posts.join(maybe_broadcast(polls), "poll_id", "left_semi")
    copies = scored_copies(
        mine, src.keywords(query_id), src.scoring_lexicon(), post_key=("poll_id", "post_id")
    )
    per_poll = totals.topic_totals(copies, by=["poll_id"])
    sink = f"{run_dir(spark, 'sentiment_backfill')}/sink"
    rows = result_rows(per_poll, clock, keys=("poll_id",)).na.drop("any")
    rows.write.parquet(sink)
    return spark.read.schema(rows.schema).parquet(sink)


