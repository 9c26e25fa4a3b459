"""Jobs over the archived per-keyword topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.operators import logs
from topicpulse.plans.inputs import DEFAULT_QUERY, Inputs


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.message_decode(Inputs(spark, tables_dir).table("topic_log"))


def topic_log_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.topic_log_dedupe(Inputs(spark, tables_dir).table("topic_log"))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.offset_gaps(Inputs(spark, tables_dir).table("topic_log"))


def partition_offsets_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.partition_offsets_summary(Inputs(spark, tables_dir).table("topic_log"))


def undecodable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.undecodable(Inputs(spark, tables_dir).table("topic_log"))


def assignment_coverage(
    spark: SparkSession,
    tables_dir: str,
    query_id: int = DEFAULT_QUERY,
    starts: dict[str, dict[int, int]] | None = None,
    first_offset: int = 1,
) -> DataFrame:
    """What a fixed consumer assignment reads of the query's topics, per partition.

    The default assignment is partition 0 of every topic from ``first_offset``,
    as a consumer with explicit start offsets reads it; every other partition
    and every earlier record counts as skipped.
    """
    src = Inputs(spark, tables_dir)
    if starts is None:
        topics = [r.topic for r in src.keywords(query_id).select("topic").distinct().collect()]
        starts = {t: {0: first_offset} for t in topics}
    return logs.assignment_coverage(src.table("topic_log"), starts)
