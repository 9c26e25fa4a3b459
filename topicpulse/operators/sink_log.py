"""Operators over the sentiment sink table, whose four columns are all strings.

``timestamp`` is written as ``yyyy-MM-dd HH:mm:ss.f`` (1-3 fraction digits,
trailing zeros cut) in the writer's zone; counts are decimal strings and may
be negative where a 32-bit counter wrapped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import decimal_count, parse_stamp, signed_count
from topicpulse.functions.time import utc_hour

SINK_COLUMNS = ["topic", "sentimentPos", "sentimentNeg", "timestamp"]
WRITER_OFFSET = "+01:00"
WRAP = 1 << 32


def typed(rows: DataFrame, offset: str = WRITER_OFFSET) -> DataFrame:
    """Add ``pos, neg, written_at`` and ``reason`` (null for a valid row)."""
    pos = decimal_count(F.col("sentimentPos"))
    neg = decimal_count(F.col("sentimentNeg"))
    written = parse_stamp(F.col("timestamp"), offset)
    negative = F.col("sentimentPos").rlike(r"^-[0-9]+$") | F.col("sentimentNeg").rlike(r"^-[0-9]+$")
    reason = (
        F.when(F.col("topic").isNull(), F.lit("null_topic"))
        .when(F.col("sentimentPos").isNull() | F.col("sentimentNeg").isNull(), F.lit("null_count"))
        .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(negative, F.lit("negative_count"))
        .when(pos.isNull() | neg.isNull(), F.lit("not_numeric"))
        .when(written.isNull(), F.lit("bad_timestamp"))
    )
    return rows.select(
        *SINK_COLUMNS,
        pos.alias("pos"),
        neg.alias("neg"),
        written.alias("written_at"),
        reason.alias("reason"),
    )


def parse(rows: DataFrame, offset: str = WRITER_OFFSET) -> tuple[DataFrame, DataFrame]:
    """Split sink rows into typed valid rows and a quarantine with a reason."""
    t = typed(rows, offset)
    valid = t.where(F.col("reason").isNull()).select("topic", "pos", "neg", "written_at")
    quarantine = t.where(F.col("reason").isNotNull()).select(*SINK_COLUMNS, "reason")
    return valid, quarantine


def dedupe(rows: DataFrame) -> DataFrame:
    """Distinct rows (nulls equal) with the number of copies."""
    return rows.groupBy(*SINK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def hourly(rows: DataFrame, offset: str = WRITER_OFFSET) -> DataFrame:
    """Valid rows, exact repeats once, rolled up per topic and UTC hour of the stamp."""
    t = typed(rows.distinct(), offset).where(F.col("reason").isNull())
    return t.groupBy("topic", utc_hour("written_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("pos").cast("long").alias("pos"),
        F.sum("neg").cast("long").alias("neg"),
    )


def wraps(rows: DataFrame) -> DataFrame:
    """One row per (row, count field) whose value is negative, with the 32-bit correction."""
    fields = F.array(
        F.struct(F.lit("sentimentPos").alias("field"), signed_count(F.col("sentimentPos")).alias("raw")),
        F.struct(F.lit("sentimentNeg").alias("field"), signed_count(F.col("sentimentNeg")).alias("raw")),
    )
    exploded = rows.select("topic", "timestamp", F.explode(fields).alias("_f"))
    return exploded.where(F.col("_f.raw") < 0).select(
        "topic",
        "timestamp",
        F.col("_f.field").alias("field"),
        F.col("_f.raw").alias("raw"),
        (F.col("_f.raw") + F.lit(WRAP)).alias("corrected"),
    )
