"""Jobs over the rows already written to the sentiment sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.operators import sink_log
from topicpulse.plans.inputs import Inputs
from topicpulse.sinks.tables import append
from topicpulse.workspace import run_dir


def sentiment_log_parse(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed valid rows; rows that do not parse are written to a quarantine table with a reason."""
    valid, quarantine = sink_log.parse(Inputs(spark, tables_dir).table("sentiment_log"))
    append(quarantine, quarantine_path or run_dir(spark, "sentiment_log_quarantine"))
    return valid


def sentiment_log_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sink_log.dedupe(Inputs(spark, tables_dir).table("sentiment_log"))


def sentiment_log_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sink_log.hourly(Inputs(spark, tables_dir).table("sentiment_log"))


def sentiment_log_wraps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sink_log.wraps(Inputs(spark, tables_dir).table("sentiment_log"))
