"""Posts that land before their poll wait in a table until it has landed too.

The posts are written once, by the batch that brought them. A narrow list, written by
each batch, says which polls' posts still wait since which batch. A batch that runs
again replaces its own posts and list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.operators.sizing import maybe_broadcast
from topicpulse.sinks.tables import overwrite_partitions, read_if_exists

LIST_SCHEMA = "poll_id long, since long, batch_id long"


def with_landed_polls(batch: DataFrame, polls: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """``batch`` and the posts under ``folder`` whose poll has landed since; the batch's others wait there.

    Polls are taken to land in the order of their ids. Posts of one that lands after
    a later poll's are accepted as if they had come late themselves.
    """
    spark, number = batch.sparkSession, F.lit(batch_id).cast("long")
    landed = maybe_broadcast(polls.select("poll_id").distinct())
    early = batch.where("poll_id is not null").join(landed, "poll_id", "left_anti").withColumn("since", number)
    overwrite_partitions(early, f"{folder}/posts", ["since"])
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in batch.schema)}, since long"
    posts = spark.read.schema(schema).parquet(f"{folder}/posts")
    waiting = posts.where(F.col("since") == number).select("poll_id", "since").distinct()
    ready = batch
    listed = read_if_exists(spark, f"{folder}/polls", LIST_SCHEMA)
    if listed is not None:
        before = listed.where((F.col("batch_id") == F.lit(batch_id - 1)) & F.col("since").isNotNull()).select("poll_id", "since")
        waiting = waiting.union(before.join(landed, "poll_id", "left_anti").select("poll_id", "since"))
        now = before.join(landed, "poll_id", "left_semi")
        batches = [r.since for r in now.select("since").distinct().collect()]  # a number per batch
        if batches:
            held = posts.where(F.col("since").isin(batches)).join(now, ["poll_id", "since"], "left_semi")
            ready = batch.union(held.select(batch.columns))
    # One row without a poll: a batch that runs again then replaces its list even if nothing waits any more.
    none = spark.range(1).select(F.lit(None).cast("long").alias("poll_id"), F.lit(None).cast("long").alias("since"))
    overwrite_partitions(waiting.union(none).withColumn("batch_id", number), f"{folder}/polls", ["batch_id"])
    return ready
