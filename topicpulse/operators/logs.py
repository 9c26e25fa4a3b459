"""Operators over the archived topic log (``topic, partition, offset, key, value, timestamp``).

Archived repeats of a record are exact copies sharing (topic, partition,
offset).  Offsets rise with time within a partition but have gaps, and some
partitions start far above 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import decode_utf8, is_valid_utf8
from topicpulse.operators.ranking import next_in_order

RECORD_KEY = ["topic", "partition", "offset"]


def message_decode(log: DataFrame) -> DataFrame:
    """Records with a value as ``topic, text``; invalid UTF-8 becomes U+FFFD, repeats kept."""
    return log.where(F.col("value").isNotNull()).select("topic", decode_utf8("value").alias("text"))


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) with ``value, ts`` and ``copies``.

    Repeats are exact copies, so grouping on the whole record is the same as
    grouping on its key and keeps the aggregate a hash aggregate.
    """
    return log.groupBy(*RECORD_KEY, "value", F.col("timestamp").alias("ts")).agg(
        F.count(F.lit(1)).alias("copies")
    )


def topic_log_dedupe(log: DataFrame) -> DataFrame:
    return distinct_records(log).select(*RECORD_KEY, "value", "ts", "copies")


def undecodable(log: DataFrame) -> DataFrame:
    """Distinct records whose value is null or not valid UTF-8, with reason and byte size."""
    reason = F.when(F.col("value").isNull(), F.lit("null")).when(
        ~is_valid_utf8("value"), F.lit("invalid_utf8")
    )
    size = F.when(F.col("value").isNotNull(), F.length("value")).cast("int")
    return (
        log.select(*RECORD_KEY, reason.alias("reason"), size.alias("size"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Missing offset ranges between consecutive archived offsets of each partition."""
    offsets = log.select(*RECORD_KEY).distinct()
    nexts = next_in_order(offsets, ["topic", "partition"], "offset", out="_next")
    gaps = nexts.where(F.col("_next") > F.col("offset") + 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"),
    )


def partition_offsets_summary(log: DataFrame) -> DataFrame:
    """Offset range, distinct records, repeats, null values and time range per partition."""
    per_record = log.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("value").isNull().cast("int")).alias("_null"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return per_record.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeats"),
        F.sum("_null").cast("long").alias("null_values"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def assignment(starts: dict[str, dict[int, int]]) -> Column:
    """True for records of the listed partitions at or after their first offsets."""
    cond = F.lit(False)
    for topic, parts in starts.items():
        for part, first in parts.items():
            cond = cond | (
                (F.col("topic") == F.lit(topic))
                & (F.col("partition") == F.lit(part))
                & (F.col("offset") >= F.lit(first))
            )
    return cond


def assigned(log: DataFrame, topics: list[str], starts: dict[str, dict[int, int]] | None) -> DataFrame:
    """Records of ``topics``; with ``starts``, only the listed partitions from their offsets.

    ``starts`` maps topic -> {partition: first offset}; None reads every
    partition from its earliest offset.
    """
    kept = log.where(F.col("topic").isin(topics))
    if starts is None:
        return kept
    return kept.where(assignment(starts))


def assignment_coverage(log: DataFrame, starts: dict[str, dict[int, int]]) -> DataFrame:
    """Per (topic, partition) of the topics in ``starts``: distinct records, offset range, read and skipped.

    A record is one (topic, partition, offset); it is read when the
    assignment ``starts`` covers it.  Partitions the assignment leaves out
    show all their records as skipped.
    """
    records = log.where(F.col("topic").isin(list(starts)))
    per_record = records.select(*RECORD_KEY).distinct().withColumn("_read", assignment(starts))
    return per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if("_read").alias("read"),
    ).withColumn("skipped", F.col("records") - F.col("read"))


def latest_commits(commits: DataFrame, consumer: str) -> DataFrame:
    """Where ``consumer`` is in each partition: ``topic, partition, next_offset, committed_at``.

    Its latest commit holds, even if an older one is higher.
    """
    newest = F.max_by(F.struct("next_offset", "committed_at"), "committed_at").alias("_c")
    mine = commits.where(F.col("consumer") == F.lit(consumer))
    return mine.groupBy("topic", F.col("partition").cast("int").alias("partition")).agg(newest).select("topic", "partition", "_c.*")
