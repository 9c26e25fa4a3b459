"""Producer side: poll rounds with a max-id cursor, routing and publishing.

A round is one search poll.  It accepts the poll's English posts with text
whose id is above the cursor left by earlier rounds, routes them to the
query's keywords and publishes one record per routed copy.  The cursor after
a round is the greater of the previous cursor and the round's largest
English post id, so it never falls.  Rounds are taken in poll_id order.  Each
micro-batch stores the largest id of the rounds it saw, and a round is only ever
filtered by the rounds before it, so a poll whose rows arrive in several batches
is accepted whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.operators.posts import english_posts
from topicpulse.operators.ranking import running_max_before
from topicpulse.operators.routing import route, with_lower
from topicpulse.operators.sizing import maybe_broadcast
from topicpulse.sinks.tables import overwrite_partitions, part_of, read_if_exists, touched_parts
from topicpulse.sinks.topics import foldered, publish, records
from topicpulse.streaming.waiting import with_landed_polls

MAXIMA_SCHEMA = "poll_id long, round_max long, batch_id long"
COPIES_SCHEMA = "poll_id long, topic string, post_id long, batch_id long"
ACCEPTED_SCHEMA = "query_id long, post_id long, part long, batch_id long"
GAPLESS_SCHEMA = "query_id long, poll_id long, topic string, post_id long, batch_id long"


def query_rounds(polls: DataFrame, query_id: int) -> DataFrame:
    """The polls that are rounds of a query: its ``ok`` ones."""
    return polls.where((F.col("query_id") == F.lit(query_id)) & (F.col("status") == "ok")).select("poll_id")


def round_maxima(rows: DataFrame, lang: str = "en") -> DataFrame:
    """The largest ``lang`` post id of each round in ``rows``, null without one: ``poll_id, round_max``."""
    return rows.groupBy("poll_id").agg(F.max(F.when(F.col("lang") == F.lit(lang), F.col("post_id"))).alias("round_max"))


def carried_cursors(maxima: DataFrame, start_cursor: int) -> DataFrame:
    """Add ``cursor_before`` to one row per round with ``poll_id, round_max``."""
    carried = running_max_before(maxima.withColumn("_g", F.lit(0)), ["_g"], "poll_id", "round_max", "_before")
    return carried.select(
        "poll_id",
        F.greatest(F.coalesce("_before", F.lit(start_cursor)), F.lit(start_cursor)).alias("cursor_before"),
        "round_max",
    )


def round_cursor_rows(rounds: DataFrame, maxima: DataFrame) -> DataFrame:
    """The cursor left after each of ``rounds``, those without posts included: ``poll_id, cursor``."""
    largest = maxima.groupBy("poll_id").agg(F.max("round_max").alias("round_max"))
    return cursors_after(carried_cursors(rounds.select("poll_id").distinct().join(largest, "poll_id", "left"), 0))


def round_cursors(rows: DataFrame, start_cursor: int, lang: str = "en") -> DataFrame:
    """One row per round in ``rows``: ``poll_id, cursor_before, round_max``.

    ``cursor_before`` is the cursor left by earlier rounds (``start_cursor``
    before the first); ``round_max`` is the round's largest ``lang`` post id.
    """
    return carried_cursors(round_maxima(rows, lang), start_cursor)


def accepted_posts(rows: DataFrame, cursors: DataFrame, lang: str = "en") -> DataFrame:
    """Rows of ``lang`` with text above their round's starting cursor, one per (poll_id, post_id)."""
    return (
        english_posts(rows, lang)
        .select("poll_id", "post_id", "text")
        .join(cursors.select("poll_id", "cursor_before"), "poll_id")
        .where((F.col("cursor_before") == 0) | (F.col("post_id") > F.col("cursor_before")))
        .dropDuplicates(["poll_id", "post_id"])
        .drop("cursor_before")
    )


def cursors_after(cursors: DataFrame) -> DataFrame:
    """The cursor left after each round: ``poll_id, cursor``; it never falls."""
    return cursors.select(
        "poll_id",
        F.greatest("cursor_before", F.coalesce("round_max", F.col("cursor_before"))).cast("long").alias("cursor"),
    )


def accept_rounds(rows: DataFrame, start_cursor: int, lang: str = "en") -> tuple[DataFrame, DataFrame]:
    """Accepted post rows and per-round cursors for the rounds in ``rows``.

    Returns ``(accepted, cursors)``: accepted rows (one per poll_id, post_id)
    with ``poll_id, post_id, text`` and one cursor row per round with the
    cursor left after it.
    """
    cursors = round_cursors(rows, start_cursor, lang)
    return accepted_posts(rows, cursors, lang), cursors_after(cursors)


def batch_cursors(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``round_cursors`` of a batch whose rounds follow, or continue, those in ``stored``.

    ``stored`` holds ``poll_id, round_max`` of earlier batches.  All before the
    batch's first round count as one number, so only rounds that overlap the
    batch are read with it.
    """
    mine = round_maxima(rows)
    first = rows.agg(F.min("poll_id")).first()[0]
    if stored is None or first is None:
        return carried_cursors(mine, 0)
    before = stored.where(F.col("poll_id") < F.lit(first)).agg(F.max("round_max")).first()[0] or 0
    since = stored.where(F.col("poll_id") >= F.lit(first)).select("poll_id", "round_max")
    largest = mine.union(since).groupBy("poll_id").agg(F.max("round_max").alias("round_max"))
    return carried_cursors(largest, before).join(mine.select("poll_id"), "poll_id", "left_semi")


def ingest_batch_fn(
    keywords: DataFrame,
    rounds: DataFrame,
    topics_dir: str,
    copies_table: str,
    maxima_table: str,
    kafka: dict[str, str] | None = None,
):
    """``foreachBatch`` function of the incremental ingest stream.

    Copies are published to folders under ``topics_dir`` or, with ``kafka``
    (producer options), to a cluster; there a batch that runs again sends again.

    ``rounds`` lists the poll_ids that are rounds of the query (its ``ok``
    polls).  Every write overwrites the batch's own partition, so a re-run
    batch replaces its output; cursors only read earlier batches' rows and the
    batch's own, so a re-run batch does not filter out its own posts.
    """

    rounds = maybe_broadcast(rounds)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mine = batch.join(rounds, "poll_id", "left_semi")
        stored = read_if_exists(spark, maxima_table, MAXIMA_SCHEMA)
        earlier = None if stored is None else stored.where(F.col("batch_id") < F.lit(batch_id))
        # One small row per round, read by the accept filter and the table of maxima.
        cursors = batch_cursors(mine, earlier).persist()
        try:
            accepted = accepted_posts(mine, cursors)
            # Accepted rows are one per (poll_id, post_id) and keyword positions are
            # distinct, so the routed copies are already unique.
            routed = route(with_lower(accepted), keywords).select("poll_id", "topic", "position", "post_id", "text")
            copies = routed.persist()
            try:
                if kafka:
                    publish(copies, topics_dir, "kafka", kafka)
                else:
                    published = foldered(records(copies)).withColumn("batch_id", F.lit(batch_id).cast("long"))
                    overwrite_partitions(published, topics_dir, ["folder", "batch_id"])
                overwrite_partitions(
                    copies.select("poll_id", "topic", "post_id").withColumn("batch_id", F.lit(batch_id).cast("long")),
                    copies_table,
                    ["batch_id"],
                )
            finally:
                copies.unpersist()
            overwrite_partitions(
                cursors.select("poll_id", "round_max").withColumn("batch_id", F.lit(batch_id).cast("long")),
                maxima_table,
                ["batch_id"],
            )
        finally:
            cursors.unpersist()

    return run


def first_rounds(rows: DataFrame, polls: DataFrame) -> DataFrame:
    """The round that accepts each post of each query, its first: ``query_id, post_id, poll_id, text``."""
    rounds = polls.where(F.col("status") == "ok").select("poll_id", "query_id")
    posts = english_posts(rows).select("poll_id", "post_id", "text").join(maybe_broadcast(rounds), "poll_id")
    return posts.groupBy("query_id", "post_id").agg(F.min("poll_id").alias("poll_id"), F.min_by("text", "poll_id").alias("text"))


def gapless_batch_fn(keywords: DataFrame, polls: Callable[[], DataFrame], base: str):
    """``foreachBatch`` function of the ingest that goes by the posts it has seen, not by the largest id.

    Accepted ids are kept per query, in parts by ranges of ids, and a batch reads only
    those near its own posts. So a post that arrives after higher ids is published too,
    and none twice. ``keywords`` has those of all queries; ``polls`` is read anew for each
    batch, and posts that land before their poll wait for it. A batch that runs again
    replaces its own rows.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        known, number = polls(), F.lit(batch_id).cast("long")
        accepted = first_rounds(with_landed_polls(batch, known, f"{base}/waiting", batch_id), known)
        before = touched_parts(batch, f"{base}/accepted", ACCEPTED_SCHEMA, batch_id)
        if before is not None:
            accepted = accepted.join(before, ["query_id", "post_id"], "left_anti")
        accepted = accepted.persist()
        try:
            seen = accepted.select("query_id", "post_id", part_of().alias("part"), number.alias("batch_id"))
            copies = route(with_lower(accepted), keywords, on=["query_id"]).withColumn("batch_id", number)
            published = foldered(records(copies)).withColumn("batch_id", number)
            overwrite_partitions(published, f"{base}/topics", ["folder", "batch_id"])
            rows = copies.select("query_id", "poll_id", "topic", "post_id", "batch_id")
            overwrite_partitions(rows, f"{base}/copies", ["batch_id"])
            overwrite_partitions(seen, f"{base}/accepted", ["part", "batch_id"])
        finally:
            accepted.unpersist()

    return run
