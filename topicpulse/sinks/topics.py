"""Publish routed posts as records of per-keyword topics, and read them back.

A record carries no key; its value is the post text as UTF-8 and the
``topic`` column names the topic, so one write routes every record.  With
``format="kafka"`` the records go to a Kafka cluster (the ``topic`` option is
left unset so the column routes); otherwise they are appended to a folder
with a sub-folder per topic, which stands in for an archived log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


def records(routed: DataFrame, text: str = "text") -> DataFrame:
    """``topic, key, value`` records: key null, value the text as UTF-8 bytes."""
    return routed.select(
        "topic", F.lit(None).cast(BinaryType()).alias("key"), F.col(text).cast("binary").alias("value")
    )


def foldered(recs: DataFrame) -> DataFrame:
    """Records with the ``folder`` of their topic; ``topic`` stays as data, since a folder can't have an empty name."""
    return recs.withColumn("folder", F.col("topic"))


def publish(
    routed: DataFrame,
    target: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    text: str = "text",
) -> None:
    """Write one record per routed copy to the topic named by its ``topic`` column."""
    recs = records(routed, text)
    if format == "kafka":
        writer = recs.write.format("kafka")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    foldered(recs).write.mode("append").partitionBy("folder").format(format).save(target)


def read_published(spark: SparkSession, target: str, format: str = "parquet") -> DataFrame:
    """Records of a folder-backed topic log: ``topic, key, value`` with value as text."""
    df = spark.read.schema("key binary, value binary, topic string").format(format).load(target)
    return df.select("topic", "key", F.col("value").cast("string").alias("value"))


def stream_published(spark: SparkSession, target: str) -> DataFrame:
    """A folder-backed topic log as a stream of ``key, value, topic``, from its first record.

    The folder is created when nothing has been published yet.
    """
    schema = "key binary, value binary, topic string"
    spark.createDataFrame([], f"{schema}, folder string").write.mode("append").partitionBy("folder").parquet(target)
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(target)
