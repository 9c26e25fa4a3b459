"""Jobs over search polls and the posts they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.operators import polls
from topicpulse.plans.inputs import DEFAULT_QUERY, Inputs


def poll_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = Inputs(spark, tables_dir)
    return polls.poll_health_daily(src.table("search_polls"), src.posts)


def refetch_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = Inputs(spark, tables_dir)
    return polls.refetch_overlap(src.table("search_polls"), src.posts)


def straggler_posts(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    src = Inputs(spark, tables_dir)
    return polls.straggler_posts(src.table("search_polls"), src.posts, query_id)


def fetch_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = Inputs(spark, tables_dir)
    return polls.fetch_delay_quantiles(src.table("search_polls"), src.posts)
