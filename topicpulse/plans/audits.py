"""Jobs that check the pipeline: consumer lag, the sink against the log, and repetitive accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.text import format_stamp
from topicpulse.operators import sink_log
from topicpulse.operators.logs import RECORD_KEY, latest_commits
from topicpulse.operators.posts import english_posts, latest_rows
from topicpulse.plans.inputs import Inputs
from topicpulse.operators.shifts import hourly_shifts
from topicpulse.streaming.sentiment import batch_totals
from topicpulse.workspace import run_dir

DEFAULT_CONSUMER = "sentiment-sink"
DEFAULT_RESTATE_FROM = "2026-03-20 00:00:00"


def topic_consumer_lag(spark: SparkSession, tables_dir: str, consumer: str = DEFAULT_CONSUMER) -> DataFrame:
    """How far ``consumer`` is behind the newest record of each topic partition.

    Its latest commit holds, even if an older one is higher.  ``lag`` counts
    offsets and ``unread`` the archived records at or above the commit, which can
    be fewer because offsets have gaps.  Without a commit everything is unread.
    """
    src = Inputs(spark, tables_dir)
    latest = latest_commits(src.table("consumer_commits"), consumer)
    offsets = src.table("topic_log").select(*RECORD_KEY).distinct()
    counted = offsets.join(latest, ["topic", "partition"], "left").groupBy("topic", "partition").agg(
        F.max("offset").alias("newest_offset"),
        F.max("next_offset").alias("next_offset"),
        F.max("committed_at").alias("committed_at"),
        F.count_if(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).alias("unread"),
    )
    return counted.select(
        "topic",
        "partition",
        "newest_offset",
        "next_offset",
        "committed_at",
        (F.col("newest_offset") + 1 - F.col("next_offset")).alias("lag"),
        "unread",
    )


def account_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: posts, distinct texts and the share of posts with the author's most frequent text.

    Texts are compared by their SHA-256, so none is shuffled.
    """
    en = english_posts(Inputs(spark, tables_dir).posts)
    narrow = en.select("post_id", "poll_id", "fetched_at", "author", F.sha2("text", 256).alias("digest"))
    posts = latest_rows(narrow, ["post_id"]).where(F.col("author").isNotNull())
    per_text = posts.groupBy("author", "digest").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("author").agg(
        F.sum("n").alias("posts"),
        F.count(F.lit(1)).alias("texts"),
        F.max("n").alias("top_text_posts"),
        (F.max("n") / F.sum("n")).alias("share"),
    )


def sink_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly totals scored from the topic log beside those in the sink, with a status for each.

    ``missing`` hours are only in the log and ``extra`` ones only in the sink;
    the others are ``equal`` or ``different``.
    """
    src = Inputs(spark, tables_dir)
    log = batch_totals(src.table("topic_log"), src.scoring_lexicon())
    log = log.select("topic", F.col("batch_start").alias("hour"), F.col("pos").alias("log_pos"), F.col("neg").alias("log_neg"))
    sink = sink_log.hourly(src.table("sentiment_log"))
    sink = sink.select("topic", "hour", F.col("pos").alias("sink_pos"), F.col("neg").alias("sink_neg"))
    same = (F.col("log_pos") == F.col("sink_pos")) & (F.col("log_neg") == F.col("sink_neg"))
    status = (
        F.when(F.col("sink_pos").isNull(), "missing").when(F.col("log_pos").isNull(), "extra").when(same, "equal").otherwise("different")
    )
    both = log.join(sink, ["topic", "hour"], "full")
    return both.select("topic", "hour", "log_pos", "log_neg", "sink_pos", "sink_neg", status.alias("status"))


def restated(stored: DataFrame, log: DataFrame, lexicon, since: Column) -> DataFrame:
    """Sink rows stamped before ``since``, and one row per topic and hour scored anew from it on."""
    written = sink_log.typed(stored).where(F.col("written_at").isNull() | (F.col("written_at") < since))
    totals = batch_totals(log.where(F.col("timestamp") >= since), lexicon)
    local = F.convert_timezone(None, F.lit(sink_log.WRITER_OFFSET), F.col("batch_start"))
    anew = totals.select("topic", F.col("pos").cast("string"), F.col("neg").cast("string"), format_stamp(local))
    return written.select(*sink_log.SINK_COLUMNS).union(anew)


def sink_restate(spark: SparkSession, tables_dir: str, since: str = DEFAULT_RESTATE_FROM) -> DataFrame:
    """Write the sink table with all hours from ``since`` (UTC) scored again, and read it back.

    Rows whose stamp is missing or unreadable stay as they are.
    """
    src = Inputs(spark, tables_dir)
    start = F.lit(f"{since}+00:00").cast("timestamp")
    sink = f"{run_dir(spark, 'sink_restate')}/sink"
    stored = src.table("sentiment_log")
    restated(stored, src.table("topic_log"), src.scoring_lexicon(), start).write.parquet(sink)
    return spark.read.schema(stored.schema).parquet(sink)


def sentiment_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the level of a keyword's hourly sentiment changed lastingly: ``topic, start_hour, hours, mean_net``."""
    src = Inputs(spark, tables_dir)
    hourly = batch_totals(src.table("topic_log"), src.scoring_lexicon())
    return hourly_shifts(hourly.select("topic", F.col("batch_start").alias("hour"), (F.col("pos") - F.col("neg")).alias("net")))
