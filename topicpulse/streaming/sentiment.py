"""Per-batch keyword sentiment over the topic stream.

Each micro-batch's totals start from zero: ``foreachBatch`` scores the
batch's distinct records and sums them per (batch hour, topic) inside the
batch.

The sink also knows which records it holds, as ranges of offsets (see
:mod:`topicpulse.streaming.offsets`), and a batch only adds records that are in none of
them. So a record counts once, whether it was archived twice, its batch runs again after
a failure, or everything is delivered anew in other batches or another order. No stream
state is needed for it. A batch appends its totals and offsets in one file, which is there
whole or not at all. One stream at a time may write to a sink.

Reading the sink adds up the batches: an hour that arrives in several batches, early or
late, keeps the messages of all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.text import decode_utf8, format_stamp, lowered, tokens
from topicpulse.functions.time import MICROS_PER_HOUR, utc_hour
from topicpulse.operators.lexicon import InlineLexicon, inline_lexicon
from topicpulse.operators.logs import RECORD_KEY
from topicpulse.operators.scoring import score, score_columns
from topicpulse.sinks.tables import read_if_exists
from topicpulse.streaming.offsets import RANGE, merged_ranges, offset_ranges, outside_ranges

#: Rows of totals have no offsets, rows of offsets no totals.
SINK_SCHEMA = (
    "batch_start timestamp, topic string, sentimentPos string, sentimentNeg string, "
    "timestamp string, partition int, first_offset long, last_offset long"
)

LexiconSource = Callable[[], "InlineLexicon | DataFrame"]


class StopAfterWrite(RuntimeError):
    """Raised by a batch after its sink write, before the batch is committed."""


def batch_messages(batch: DataFrame) -> DataFrame:
    """Records of a batch with a value, decoded: ``topic, partition, offset, text, batch_start``."""
    return batch.where(F.col("value").isNotNull()).select(
        *RECORD_KEY, decode_utf8("value").alias("text"), utc_hour("timestamp").alias("batch_start")
    )


def scored_messages(msgs: DataFrame, lexicon: InlineLexicon | DataFrame) -> DataFrame:
    """Add ``pos, neg`` to messages, with an embedded or a joined lexicon."""
    if isinstance(lexicon, InlineLexicon):
        pos, neg = score_columns("_lt", lexicon)
        return msgs.withColumn("_lt", lowered("text")).withColumn("pos", pos).withColumn("neg", neg).drop("_lt")
    keyed = msgs.withColumn("_row", F.monotonically_increasing_id())
    return score(keyed, lexicon, key=["_row"]).drop("_row")


def unique_scores(batch: DataFrame, lexicon: InlineLexicon | DataFrame) -> DataFrame:
    """The scores of a batch's records, each once: the record key, ``batch_start, pos, neg``.

    Each record is scored where it is read; archived repeats are then dropped with
    only the key, hour and scores carried, so no message text is shuffled.
    """
    return scored_messages(batch_messages(batch), lexicon).drop("text").dropDuplicates(RECORD_KEY)


def hour_totals(scores: DataFrame) -> DataFrame:
    return scores.groupBy("batch_start", "topic").agg(
        F.sum("pos").cast("long").alias("pos"), F.sum("neg").cast("long").alias("neg")
    )


def batch_totals(batch: DataFrame, lexicon: InlineLexicon | DataFrame) -> DataFrame:
    """Totals per (batch_start, topic) of one batch, starting from zero."""
    return hour_totals(unique_scores(batch, lexicon))


def sink_rows(totals: DataFrame, clock: str | None = None) -> DataFrame:
    """The sink layout: four strings per row and the hour they belong to."""
    ts = F.current_timestamp() if clock is None else F.to_timestamp(F.lit(clock))
    return totals.select(
        "batch_start",
        "topic",
        F.col("pos").cast("string").alias("sentimentPos"),
        F.col("neg").cast("string").alias("sentimentNeg"),
        format_stamp(ts).alias("timestamp"),
    ).na.drop("any")


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The sink read back, typed and added up over batches: ``batch_start, topic, pos, neg``."""
    rows = spark.read.schema(SINK_SCHEMA).parquet(sink).where(F.col("first_offset").isNull())
    return rows.groupBy("batch_start", "topic").agg(
        F.sum(F.col("sentimentPos").cast("long")).alias("pos"),
        F.sum(F.col("sentimentNeg").cast("long")).alias("neg"),
    )


def counted_ranges(spark: SparkSession, sink: str) -> DataFrame | None:
    """The offsets that the sink holds, or None before the first batch."""
    rows = read_if_exists(spark, sink, SINK_SCHEMA)
    return None if rows is None else rows.where(F.col("first_offset").isNotNull()).select(*RANGE)


def append_to_sink(totals: DataFrame, ranges: DataFrame, sink: str, clock: str | None = None) -> None:
    """Append totals and the offsets that they cover as one file."""
    both = sink_rows(totals, clock).unionByName(ranges, allowMissingColumns=True)
    both.repartition(1).write.mode("append").parquet(sink)


def compact_sink(spark: SparkSession, sink: str, target: str, clock: str | None = None) -> None:
    """Write the sink to a new folder with one row per hour and topic and as few ranges as possible."""
    append_to_sink(read_sink(spark, sink), merged_ranges(counted_ranges(spark, sink)), target, clock)


def sentiment_batch_fn(
    sink: str,
    lexicon: LexiconSource,
    reload_each_batch: bool = False,
    clock: str | None = None,
    stop_after_hour: int | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that totals a batch's new records and appends them to ``sink``.

    With ``reload_each_batch`` the lexicon is read again at the start of every
    batch, so a changed word list applies from the next batch without a
    restart; otherwise it is read once, when the function is built.
    ``stop_after_hour`` (hours since the epoch) makes the first batch that reaches
    that hour raise :class:`StopAfterWrite` after its write, leaving it uncommitted.
    """
    fixed = None if reload_each_batch else _resolve(lexicon())

    def run(batch: DataFrame, batch_id: int) -> None:
        lex = _resolve(lexicon()) if reload_each_batch else fixed
        scores = unique_scores(batch, lex)
        counted = counted_ranges(batch.sparkSession, sink)
        new = (scores if counted is None else outside_ranges(scores, counted)).persist()
        try:
            append_to_sink(hour_totals(new), offset_ranges(new), sink, clock)
            if stop_after_hour is not None:
                hours = F.unix_micros("batch_start") / F.lit(MICROS_PER_HOUR)
                if not new.where(hours >= F.lit(stop_after_hour)).isEmpty():
                    raise StopAfterWrite(f"stopped after writing batch {batch_id}")
        finally:
            new.unpersist()

    return run


def _resolve(lexicon: InlineLexicon | DataFrame) -> InlineLexicon | DataFrame:
    lex = inline_lexicon(lexicon)
    return lex if lex is not None else lexicon


def running_totals(
    stream: DataFrame, lexicon: InlineLexicon | DataFrame, late_after: str | None = None
) -> DataFrame:
    """Running ``messages, pos, neg`` per topic over a topic-log stream.

    Archived repeats are removed with a streaming de-duplication on the record
    key, and the totals are a streaming aggregation whose state, one row per
    topic, lives in the checkpoint; in update mode each batch emits the topics
    it changed.

    By default the de-duplication keeps every record key it has seen, so the
    totals are exact whatever order the log arrives in.  Where a deployment
    knows how late a record can arrive, ``late_after`` (for example
    ``"1 hour"``) bounds that state: repeats are exact copies with the same
    record time, so the key and time are de-duplicated under a watermark and
    only the last ``late_after`` of record time is kept.  A record arriving
    more than ``late_after`` behind the newest record time is then dropped as
    late, which makes the totals depend on arrival order.
    """
    records = stream.where(F.col("value").isNotNull())
    if late_after is None:
        records = records.dropDuplicates(RECORD_KEY)
    else:
        records = records.withWatermark("timestamp", late_after).dropDuplicates([*RECORD_KEY, "timestamp"])
    msgs = records.select("topic", decode_utf8("value").alias("text"))
    if not isinstance(lexicon, InlineLexicon):
        return _running_totals_by_join(msgs, lexicon)
    pos, neg = score_columns("_lt", lexicon)
    scored = msgs.withColumn("_lt", lowered("text")).select("topic", pos.alias("pos"), neg.alias("neg"))
    return scored.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("pos").cast("long").alias("pos"),
        F.sum("neg").cast("long").alias("neg"),
    )


def _running_totals_by_join(msgs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The same totals with the lexicon joined to the tokens; a null token stands for the message."""
    words = F.concat(F.array(F.lit(None).cast("string")), tokens(lowered("text")))
    each = msgs.select("topic", F.explode(words).alias("word")).where("word is null or word <> ''")
    return each.join(lexicon, "word", "left").groupBy("topic").agg(
        F.count_if(F.col("word").isNull()).alias("messages"),
        F.count_if(F.col("polarity") > 0).alias("pos"),
        F.count_if(F.col("polarity") < 0).alias("neg"),
    )


def latest_totals(updates: DataFrame) -> DataFrame:
    """The last emitted row per topic from a table of per-batch updates."""
    best = updates.groupBy("topic").agg(
        F.max_by(F.struct("messages", "pos", "neg"), "batch_id").alias("_t")
    )
    return best.select("topic", "_t.messages", "_t.pos", "_t.neg")
