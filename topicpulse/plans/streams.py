"""Streaming jobs over the landed tables.

Each job reads its table as a stream with a checkpoint, until all that has
landed is processed.  By default one batch takes all files, and Spark spreads it
over the cluster like any other job.  ``files_per_batch`` bounds a micro-batch.
Results do not depend on it; for first arrivals and the ingest cursor that needs
files that landed in the order of their fetches.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.operators import logs
from topicpulse.operators.logs import RECORD_KEY
from topicpulse.plans.audits import DEFAULT_CONSUMER
from topicpulse.plans.inputs import DEFAULT_QUERY, Inputs
from topicpulse.plans.sentiment import DEFAULT_CLOCK
from topicpulse.sinks.tables import overwrite_partitions
from topicpulse.operators.routing import route, with_lower
from topicpulse.sinks.topics import publish
from topicpulse.sources.keywords import keyword_table
from topicpulse.sources.kafka import kafka_stream
from topicpulse.sources.tables import stream_landed_table
from topicpulse.streaming import changes, commits, ingest, landing, search_index, sentiment
from topicpulse.streaming.runner import run_available
from topicpulse.workspace import run_dir

DEFAULT_STOP_HOUR = "2026-03-15 12:00:00"


def _epoch_hour(utc_text: str) -> int:
    dt = datetime.strptime(utc_text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) // 3600


def microbatch_sentiment(
    spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, clock: str | None = DEFAULT_CLOCK
) -> DataFrame:
    """Totals per UTC hour and topic of the topic stream, added up batch by batch in the sink.

    Returns the sink read back: ``batch_start, topic, pos, neg``.
    """
    src = Inputs(spark, tables_dir)
    base = run_dir(spark, "microbatch_sentiment")
    fn = sentiment.sentiment_batch_fn(f"{base}/sink", src.scoring_lexicon, clock=clock)
    log = stream_landed_table(spark, tables_dir, "topic_log", files_per_batch)
    run_available(log, f"{base}/checkpoint", fn)
    return sentiment.read_sink(spark, f"{base}/sink")


def lexicon_refresh_stream(
    spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, clock: str | None = DEFAULT_CLOCK
) -> DataFrame:
    """The same totals with the word lists read again at the start of every batch."""
    base = run_dir(spark, "lexicon_refresh_stream")
    fn = sentiment.sentiment_batch_fn(
        f"{base}/sink", lambda: Inputs(spark, tables_dir).scoring_lexicon(), reload_each_batch=True, clock=clock
    )
    log = stream_landed_table(spark, tables_dir, "topic_log", files_per_batch)
    run_available(log, f"{base}/checkpoint", fn)
    return sentiment.read_sink(spark, f"{base}/sink")


def sentiment_stream_restart(
    spark: SparkSession,
    tables_dir: str,
    stop_hour: str = DEFAULT_STOP_HOUR,
    files_per_batch: int | None = None,
    clock: str | None = DEFAULT_CLOCK,
) -> DataFrame:
    """Stop the stream after the batch that reaches ``stop_hour`` wrote its rows, then restart it.

    The stopping batch fails after its sink write and before its commit. The
    restarted query runs it again from the checkpoint. The sink has its records
    already and takes none of them twice.
    """
    src = Inputs(spark, tables_dir)
    base = run_dir(spark, "sentiment_stream_restart")
    sink, checkpoint = f"{base}/sink", f"{base}/checkpoint"
    stopping = sentiment.sentiment_batch_fn(
        sink, src.scoring_lexicon, clock=clock, stop_after_hour=_epoch_hour(stop_hour)
    )
    log = stream_landed_table(spark, tables_dir, "topic_log", files_per_batch)
    try:
        run_available(log, checkpoint, stopping)
    except StreamingQueryException as err:
        if "stopped after writing" not in str(err):
            raise
        run_available(log, checkpoint, sentiment.sentiment_batch_fn(sink, src.scoring_lexicon, clock=clock))
    return sentiment.read_sink(spark, sink)


def sink_upsert(
    spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, clock: str | None = DEFAULT_CLOCK
) -> DataFrame:
    """The same totals with every batch delivered twice, the second time after all others.

    The second delivery is the stream run again from an empty checkpoint into the
    same sink, which knows the offsets that it holds and takes no record twice.
    """
    src = Inputs(spark, tables_dir)
    base = run_dir(spark, "sink_upsert")
    fn = sentiment.sentiment_batch_fn(f"{base}/sink", src.scoring_lexicon, clock=clock)
    log = stream_landed_table(spark, tables_dir, "topic_log", files_per_batch)
    for delivery in ("first", "second"):
        run_available(log, f"{base}/checkpoint-{delivery}", fn)
    return sentiment.read_sink(spark, f"{base}/sink")


def running_topic_sentiment(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running totals per topic over the whole topic stream, kept in checkpointed state."""
    base = run_dir(spark, "running_topic_sentiment")
    updates = f"{base}/updates"

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), updates, ["batch_id"])

    log = stream_landed_table(spark, tables_dir, "topic_log", files_per_batch)
    totals = sentiment.running_totals(log, Inputs(spark, tables_dir).scoring_lexicon())
    run_available(totals, f"{base}/checkpoint", write_updates, output_mode="update")
    table = spark.read.schema("topic string, messages long, pos long, neg long, batch_id long").parquet(updates)
    return sentiment.latest_totals(table)


def topic_log_landing(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The topic log landed as a clean typed table partitioned by topic; bad records quarantined."""
    base = run_dir(spark, "topic_log_landing")
    log = stream_landed_table(spark, tables_dir, "topic_log", files_per_batch).dropDuplicates(RECORD_KEY)
    run_available(log, f"{base}/checkpoint", landing.log_landing_fn(f"{base}/clean", f"{base}/quarantine"))
    return landing.read_clean_log(spark, f"{base}/clean")


def stream_post_dedupe(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Each post emitted once, from its first landed row, over the stream of posts."""
    base = run_dir(spark, "stream_post_dedupe")
    out = f"{base}/first_arrivals"

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), out, ["batch_id"])

    posts = stream_landed_table(spark, tables_dir, "posts", files_per_batch)
    run_available(landing.first_arrivals(posts), f"{base}/checkpoint", write, output_mode="update")
    return spark.read.schema(landing.FIRST_ARRIVAL_SCHEMA).parquet(out).drop("batch_id")


def posts_landing(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Validated posts, one row per post, merged batch by batch; bad rows quarantined."""
    base = run_dir(spark, "posts_landing")
    fn = landing.posts_landing_fn(lambda: Inputs(spark, tables_dir).table("search_polls"), base)
    run_available(stream_landed_table(spark, tables_dir, "posts", files_per_batch), f"{base}/checkpoint", fn)
    return landing.read_posts(spark, base)


def incremental_ingest(
    spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY, files_per_batch: int | None = None
) -> DataFrame:
    """Producer rounds over the query's polls in order, with a stored max-id cursor.

    Returns the accepted routed copies: ``poll_id, topic, post_id``.
    """
    src = Inputs(spark, tables_dir)
    base = run_dir(spark, "incremental_ingest")
    rounds = ingest.query_rounds(src.table("search_polls"), query_id)
    maxima = f"{base}/round_maxima"
    fn = ingest.ingest_batch_fn(src.keywords(query_id), rounds, f"{base}/topics", f"{base}/copies", maxima)
    run_available(stream_landed_table(spark, tables_dir, "posts", files_per_batch), f"{base}/checkpoint", fn)
    ingest.round_cursor_rows(rounds, spark.read.schema(ingest.MAXIMA_SCHEMA).parquet(maxima)).write.parquet(f"{base}/cursors")
    copies = spark.read.schema(ingest.COPIES_SCHEMA).parquet(f"{base}/copies")
    return copies.select("poll_id", "topic", "post_id")


def gapless_ingest(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Producer rounds of every saved query that accept each post once, whatever the order of ids.

    Returns the published copies: ``query_id, poll_id, topic, post_id``.
    """
    src = Inputs(spark, tables_dir)
    base = run_dir(spark, "gapless_ingest")
    keywords = keyword_table(src.table("keyword_queries"))
    fn = ingest.gapless_batch_fn(keywords, lambda: src.table("search_polls"), base)
    run_available(stream_landed_table(spark, tables_dir, "posts", files_per_batch), f"{base}/checkpoint", fn)
    copies = spark.read.schema(ingest.GAPLESS_SCHEMA).parquet(f"{base}/copies")
    return copies.select("query_id", "poll_id", "topic", "post_id")


def topic_sentiment_changes(
    spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY, files_per_batch: int | None = None
) -> DataFrame:
    """How each poll changed the keywords' totals: new posts add, a newer copy of a post takes the old score back."""
    src = Inputs(spark, tables_dir)
    base = run_dir(spark, "topic_sentiment_changes")
    fn = changes.changes_batch_fn(src.keywords(query_id), src.scoring_lexicon(), base)
    run_available(stream_landed_table(spark, tables_dir, "posts", files_per_batch), f"{base}/checkpoint", fn)
    return changes.read_changes(spark, base)


def post_search(
    spark: SparkSession,
    tables_dir: str,
    searches: tuple[str, ...] = ("train delay", "great coffee", "rain umbrella"),
    k: int = 20,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Index the landed posts and return the most relevant ones for each search: ``search, rank, post_id, score``."""
    base = run_dir(spark, "post_search")
    posts = stream_landed_table(spark, tables_dir, "posts", files_per_batch)
    run_available(posts, f"{base}/checkpoint", search_index.index_batch_fn(base))
    return search_index.search(spark, base, list(searches), k)


def resume_from_commits(
    spark: SparkSession, tables_dir: str, consumer: str = DEFAULT_CONSUMER, files_per_batch: int | None = None
) -> DataFrame:
    """Score only the records after a consumer's committed offsets, then commit the new ones.

    Returns a row per topic partition with its offsets before and after and the totals in between.
    """
    src = Inputs(spark, tables_dir)
    base = run_dir(spark, "resume_from_commits")
    positions = logs.latest_commits(src.table("consumer_commits"), consumer)
    fn = commits.resume_batch_fn(consumer, positions, src.scoring_lexicon(), f"{base}/sink", f"{base}/commits")
    log = stream_landed_table(spark, tables_dir, "topic_log", files_per_batch).dropDuplicates(RECORD_KEY)
    run_available(log, f"{base}/checkpoint", fn)
    return commits.resumed_totals(spark, f"{base}/sink", positions)


def producer_poll_round(
    spark: SparkSession, tables_dir: str, poll_id: int = 1, cursor: int = 0
) -> DataFrame:
    """One producer round: route and publish one poll's new posts and store the new cursor.

    The poll's English posts with text and an id above ``cursor`` (0 keeps
    all) are routed to the keywords of the poll's query, written as routed
    copies, published to per-keyword topics with no record key, and the
    round's cursor is appended to the cursor table, never below ``cursor``.
    Returns the routed copies: ``topic, post_id, text``.
    """
    src = Inputs(spark, tables_dir)
    base = run_dir(spark, "producer_poll_round")
    poll = src.table("search_polls").where(F.col("poll_id") == F.lit(poll_id)).select("query_id")
    keywords = keyword_table(src.table("keyword_queries")).join(poll, "query_id").select("position", "topic")
    rows = src.posts.where((F.col("poll_id") == F.lit(poll_id)) & F.col("text").isNotNull())
    accepted, cursors = ingest.accept_rounds(rows, cursor)
    routed = route(with_lower(accepted), keywords).select("topic", "position", "post_id", "text")
    routed.write.parquet(f"{base}/copies")
    copies = spark.read.schema("topic string, position int, post_id long, text string").parquet(f"{base}/copies")
    publish(copies, f"{base}/topics")
    seed = spark.createDataFrame([(poll_id, cursor)], "poll_id long, cursor long")
    seed.unionByName(cursors).agg(F.max("cursor").alias("cursor")).select(
        F.lit(poll_id).cast("long").alias("poll_id"), "cursor"
    ).write.mode("append").parquet(f"{base}/cursors")
    return copies.select("topic", "post_id", "text")


def topic_subscribe(
    spark: SparkSession,
    tables_dir: str,
    query_id: int = DEFAULT_QUERY,
    starts: dict[str, dict[int, int]] | None = None,
    first_offset: int = 1,
    bootstrap: str | None = None,
) -> DataFrame:
    """The query's topics read as one stream from explicit partitions and offsets.

    By default partition 0 of every topic is read from offset ``first_offset``;
    pass ``starts`` to choose, and ``first_offset=None`` with no ``starts`` to
    read every partition from the earliest offset.  With ``bootstrap`` the
    records come from a live Kafka cluster, assigned the same partitions and
    offsets; otherwise from the archived topic log.
    """
    src = Inputs(spark, tables_dir)
    base = run_dir(spark, "topic_subscribe")
    topics = [r.topic for r in src.keywords(query_id).select("topic").distinct().collect()]
    if starts is None and first_offset is not None:
        starts = {t: {0: first_offset} for t in topics}
    if bootstrap:
        stream = kafka_stream(spark, bootstrap, topics, starts)
        read = stream
    else:
        stream = stream_landed_table(spark, tables_dir, "topic_log")
        read = logs.assigned(stream, topics, starts)
    read = read.select(
        "topic", "partition", "offset", F.make_valid_utf8(F.col("value").cast("string")).alias("text")
    )
    query = (
        read.writeStream.format("parquet")
        .option("path", f"{base}/records")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = spark.read.schema("topic string, partition int, offset long, text string").parquet(f"{base}/records")
    return out.distinct()
