"""Resume a consumer of the topic log from its committed offsets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.text import decode_utf8
from topicpulse.operators.lexicon import InlineLexicon
from topicpulse.operators.logs import RECORD_KEY
from topicpulse.sinks.tables import overwrite_partitions
from topicpulse.streaming.sentiment import scored_messages

PARTITION = ["topic", "partition"]
TOTALS_SCHEMA = "topic string, partition int, reached long, messages long, pos long, neg long, batch_id long"
COMMITS_SCHEMA = "consumer string, topic string, partition int, next_offset long, committed_at timestamp, batch_id long"


def partition_totals(batch: DataFrame, positions: DataFrame, lexicon: InlineLexicon | DataFrame) -> DataFrame:
    """Messages and word totals at or above the committed ``positions``, and the offset reached, per partition.

    Records below the position only count towards ``reached``.
    """
    at = batch.join(positions.select(*PARTITION, "next_offset"), PARTITION, "left")
    unread = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    scored = scored_messages(at.select(*RECORD_KEY, F.when(unread, decode_utf8("value")).alias("text")), lexicon)
    total = lambda c: F.coalesce(F.sum(F.when(F.col("text").isNotNull(), F.col(c))), F.lit(0)).alias(c)
    return scored.groupBy(*PARTITION).agg(
        (F.max("offset") + 1).alias("reached"), F.count("text").alias("messages"), total("pos"), total("neg")
    )


def resumed_totals(spark: SparkSession, sink: str, positions: DataFrame) -> DataFrame:
    """The sink added up over batches, with the offsets before and after the run."""
    rows = spark.read.schema(TOTALS_SCHEMA).parquet(sink).groupBy(*PARTITION).agg(
        F.max("reached").alias("reached"), *[F.sum(c).alias(c) for c in ("messages", "pos", "neg")]
    )
    before = positions.select(*PARTITION, F.col("next_offset").alias("from_offset"))
    return rows.join(before, PARTITION, "left").select(
        *PARTITION, "from_offset", "messages", "pos", "neg", F.greatest("reached", "from_offset").alias("next_offset")
    )


def resume_batch_fn(
    consumer: str, positions: DataFrame, lexicon: InlineLexicon | DataFrame, sink: str, commits: str
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that writes a batch's totals and then commits the offsets they cover.

    The commits are read from the written totals, so none can be ahead of them.
    A batch that runs again replaces its own totals and commits.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        bid = F.lit(batch_id).cast("long")
        overwrite_partitions(partition_totals(batch, positions, lexicon).withColumn("batch_id", bid), sink, ["batch_id"])
        reached = resumed_totals(batch.sparkSession, sink, positions)
        rows = reached.select(F.lit(consumer).alias("consumer"), *PARTITION, "next_offset", F.current_timestamp().alias("committed_at"))
        overwrite_partitions(rows.withColumn("batch_id", bid), commits, ["batch_id"])

    return run
