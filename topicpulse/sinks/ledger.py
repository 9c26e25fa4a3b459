"""Appends to a SQL table that count once, even if a batch is tried again.

A SQL append can't be undone, so a batch that fails after its write and before its commit
leaves rows behind. Each try therefore marks its rows with a name of its own, and a ledger
lists, for each batch, the one try that was finished. Readers take only rows of listed
tries, and a batch that is listed already is not written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.sinks import sql
from topicpulse.sinks.tables import read_if_exists

LEDGER_SCHEMA = "batch string, delivery string"


def finished(spark: SparkSession, ledger: str) -> DataFrame:
    """The finished tries: ``batch, delivery``."""
    rows = read_if_exists(spark, ledger, LEDGER_SCHEMA)
    return spark.createDataFrame([], LEDGER_SCHEMA) if rows is None else rows


def finish(spark: SparkSession, ledger: str, batch: str, delivery: str) -> None:
    """List a try; its one small file is there whole or not at all."""
    spark.createDataFrame([(batch, delivery)], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger)


def append_once(
    rows: DataFrame, table: str, batch: str, ledger: str, url: str | None = None, properties: dict[str, str] | None = None
) -> None:
    """Append result rows for ``batch`` to a table with a ``delivery`` column, unless the ledger has the batch."""
    spark = rows.sparkSession
    if not finished(spark, ledger).where(F.col("batch") == F.lit(batch)).isEmpty():
        return
    delivery = uuid.uuid4().hex
    sql.append(rows, table, url, properties, delivery)
    finish(spark, ledger, batch, delivery)


def read_finished(
    spark: SparkSession, table: str, ledger: str, url: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """The table's result rows that belong to finished tries."""
    rows = sql.read_back(spark, table, url, properties, [*sql.RESULT_COLUMNS, sql.DELIVERY])
    return rows.join(finished(spark, ledger), sql.DELIVERY, "left_semi").select(*sql.RESULT_COLUMNS)
