"""Which records of the topic log were counted, as ranges of offsets.

Offsets of a partition are nearly gapless, so what was counted takes one row for each
gap, not for each record. Ranges end at every BLOCK-th offset: a record is then looked up
by an equi-join on its block, and however busy a partition is, no group of rows is
larger than a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.operators.sizing import maybe_broadcast

BLOCK_BITS = 16
RANGE = ["topic", "partition", "first_offset", "last_offset"]
_BLOCK = ["topic", "partition", "_block"]


def _with_block(df: DataFrame, offset: str) -> DataFrame:
    return df.withColumn("_block", F.shiftright(offset, BLOCK_BITS))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible; ranges may touch, overlap or repeat."""
    in_order = Window.partitionBy(*_BLOCK).orderBy("first_offset")
    reached = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("first_offset") > reached + 1).cast("int"), F.lit(1))
    numbered = _with_block(ranges.select(*RANGE), "first_offset").withColumn("_begins", begins)
    numbered = numbered.withColumn("_range", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*_BLOCK, "_range").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")
    ).select(*RANGE)


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as ranges: ``topic, partition, first_offset, last_offset``."""
    offset = F.col("offset")
    return merged_ranges(records.select("topic", "partition", offset.alias("first_offset"), offset.alias("last_offset")))


def outside_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ``records`` whose offset is in none of ``ranges``."""
    counted = maybe_broadcast(_with_block(ranges.select(*RANGE), "first_offset")).alias("c")
    rows = _with_block(records, "offset").alias("r")
    same_block = [F.col(f"r.{c}") == F.col(f"c.{c}") for c in _BLOCK]
    within = F.col("r.offset").between(F.col("c.first_offset"), F.col("c.last_offset"))
    return rows.join(counted, [*same_block, within], "left_anti").drop("_block")
