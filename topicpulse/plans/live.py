"""The whole flow as two continuous streams: posts to keyword topics, topics to a SQL table."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicpulse.functions.text import decode_utf8
from topicpulse.operators.lexicon import inline_from_lines, lexicon_merge
from topicpulse.operators.totals import topic_totals
from topicpulse.plans.inputs import DEFAULT_QUERY, Inputs
from topicpulse.plans.sentiment import result_rows
from topicpulse.sinks import sql
from topicpulse.sinks.ledger import append_once, read_finished
from topicpulse.sinks.topics import stream_published
from topicpulse.sources.kafka import kafka_stream
from topicpulse.sources.tables import stream_landed_table
from topicpulse.sources.word_lists import lexicon_load, read_word_list_files
from topicpulse.streaming import ingest
from topicpulse.streaming.sentiment import scored_messages
from topicpulse.streaming.waiting import with_landed_polls
from topicpulse.workspace import run_dir


#: The ledger of finished appends, in the folder of the flow.
APPENDED = "appended"


@dataclass(frozen=True)
class LiveSettings:
    """Where the flow publishes and appends, and how often it looks for new input.

    ``word_files`` are the paths of the positive and, if there is one, the
    negative word list; without them the ``word_lists`` table is used. With
    ``brokers`` the topics are on a Kafka cluster, else in a folder. With ``url``
    the totals go over JDBC to ``table``, else to a Spark SQL table. The table has a
    column that names each row's delivery; rows of failed tries stay in it, and
    :func:`topicpulse.sinks.ledger.read_finished` leaves them out.
    """

    interval: str = "2 seconds"
    word_files: tuple[str, ...] = ()
    brokers: str | None = None
    url: str | None = None
    table: str = "sentiment"
    properties: dict[str, str] | None = None


def start_live(
    spark: SparkSession, tables_dir: str, folder: str, settings: LiveSettings, query_id: int = DEFAULT_QUERY
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start publishing new posts and scoring the topics; both run until they are stopped.

    ``folder`` keeps the checkpoints, the cursor and folder topics. Starting again
    with the same one goes on where the streams stopped. Polls are read anew in every
    batch, and posts that land before their poll wait for it.
    """
    src = Inputs(spark, tables_dir)
    lines = read_word_list_files(spark, *settings.word_files) if settings.word_files else src.table("word_lists")
    lexicon = inline_from_lines(lines) or lexicon_merge(lexicon_load(lines))
    keywords, topics = src.keywords(query_id), f"{folder}/topics"
    kafka = {"kafka.bootstrap.servers": settings.brokers} if settings.brokers else None

    def start(stream: DataFrame, name: str, fn) -> StreamingQuery:
        writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint-{name}").foreachBatch(fn)
        return writer.trigger(processingTime=settings.interval).start()

    def append_totals(batch: DataFrame, batch_id: int) -> None:
        messages = batch.where(F.col("value").isNotNull()).select("topic", decode_utf8("value").alias("text"))
        rows = result_rows(topic_totals(scored_messages(messages, lexicon)), clock=None)
        append_once(rows, settings.table, str(batch_id), f"{folder}/{APPENDED}", settings.url, settings.properties)

    def publish_new(batch: DataFrame, batch_id: int) -> None:
        polls = src.table("search_polls")
        ready = with_landed_polls(batch, polls, f"{folder}/waiting", batch_id)
        rounds = ingest.query_rounds(polls, query_id)
        ingest.ingest_batch_fn(keywords, rounds, topics, f"{folder}/copies", f"{folder}/round_maxima", kafka)(ready, batch_id)

    if kafka:
        names = [r.topic for r in keywords.select("topic").distinct().collect()]
        published = kafka_stream(spark, settings.brokers, names, None)
    else:
        published = stream_published(spark, topics)
    posts = stream_landed_table(spark, tables_dir, "posts")
    # Without rows of its own, this starts a batch for waiting posts when polls land.
    polls = stream_landed_table(spark, tables_dir, "search_polls").where(F.lit(False))
    posts = posts.union(polls.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in posts.schema]))
    return start(posts, "posts", publish_new), start(published, "topics", append_totals)


def live_keyword_sentiment(
    spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY, settings: LiveSettings | None = None
) -> DataFrame:
    """Run the flow until all landed posts are scored, stop it, and add up the SQL table per topic."""
    folder = run_dir(spark, "live_keyword_sentiment")
    if settings is None:
        settings = LiveSettings(table=f"live_{uuid.uuid4().hex[:12]}")
        sql.create_catalog_table(spark, settings.table, f"{folder}/{settings.table}", deliveries=True)
    queries = start_live(spark, tables_dir, folder, settings, query_id)
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    rows = read_finished(spark, settings.table, f"{folder}/{APPENDED}", settings.url, settings.properties)
    return rows.groupBy("topic").agg(
        F.sum(F.col("sentimentPos").cast("long")).alias("pos"), F.sum(F.col("sentimentNeg").cast("long")).alias("neg")
    )
