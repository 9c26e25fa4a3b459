"""Jobs that write: topic publishing, the routing audit table and the SQL sink."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.plans.inputs import DEFAULT_QUERY, Inputs
from topicpulse.plans.sentiment import DEFAULT_CLOCK, result_format, routed_copies
from topicpulse.sinks import sql
from topicpulse.sinks.topics import publish, read_published
from topicpulse.workspace import run_dir


def _copies_with(src: Inputs, query_id: int, extra: tuple[str, ...]) -> DataFrame:
    return routed_copies(src.posts, src.keywords(query_id), extra=("text", *extra))


def topic_publish(
    spark: SparkSession,
    tables_dir: str,
    query_id: int = DEFAULT_QUERY,
    target: str | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish every routed copy's text to its keyword's topic, then read the records back.

    With ``format="kafka"`` the records go to Kafka (pass the producer
    options); the read-back then applies only to the folder formats.
    """
    src = Inputs(spark, tables_dir)
    target = target or f"{run_dir(spark, 'topic_publish')}/topics"
    publish(_copies_with(src, query_id, ()), target, format, options)
    return read_published(spark, target, format)


def route_audit(
    spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY, table: str | None = None
) -> DataFrame:
    """Audit lines ``Id: <id> @<author> - <text>`` for every routed copy, written to a table."""
    src = Inputs(spark, tables_dir)
    table = table or f"{run_dir(spark, 'route_audit')}/audit"
    copies = _copies_with(src, query_id, ("author",))
    lines = copies.select(
        "topic",
        "post_id",
        F.format_string("Id: %d @%s - %s", "post_id", "author", "text").alias("line"),
    )
    lines.write.mode("append").parquet(table)
    return spark.read.schema("topic string, post_id long, line string").parquet(table)


def jdbc_append(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    table: str | None = None,
    properties: dict[str, str] | None = None,
    clock: str = DEFAULT_CLOCK,
    times: int = 2,
) -> DataFrame:
    """Append the formatted totals ``times`` times to a SQL table and read the table back.

    With ``url`` the table is written over JDBC; without it, a Spark SQL
    table with the same string columns is created under the working folder
    and appended with ``INSERT INTO``.
    """
    rows = result_format(spark, tables_dir, clock=clock)
    name = table or ("sentiment" if url else f"sentiment_{uuid.uuid4().hex[:12]}")
    if not url:
        sql.create_catalog_table(spark, name, f"{run_dir(spark, 'jdbc_append')}/{name}")
    for _ in range(times):
        sql.append(rows, name, url, properties)
    return sql.read_back(spark, name, url, properties)
