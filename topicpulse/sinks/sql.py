"""Append result rows to a SQL table whose columns are variable-length strings.

The sink keeps the pipeline's four string columns.  Over JDBC they are created as
``VARCHAR`` so that equality filters work on every database (many JDBC
dialects would otherwise create large-object columns).  Delivery is at least
once: a retried batch may append its rows again. A fifth column can name the
delivery that a row came with (see :mod:`topicpulse.sinks.ledger`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_COLUMNS = ["topic", "sentimentPos", "sentimentNeg", "timestamp"]
DELIVERY = "delivery"
TOPIC_LENGTH = 4000


def _prepared(rows: DataFrame, delivery: str | None) -> DataFrame:
    """The result columns of rows without nulls, with the name of the delivery if there is one."""
    whole = rows.select(*RESULT_COLUMNS).na.drop("any")
    return whole if delivery is None else whole.withColumn(DELIVERY, F.lit(delivery))


def jdbc_append(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    delivery: str | None = None,
    topic_length: int = TOPIC_LENGTH,
) -> None:
    """Append rows without nulls to ``table`` over JDBC; a new table takes topics of up to ``topic_length`` characters."""
    ready = _prepared(rows, delivery)
    types = ", ".join(f"{c} VARCHAR({topic_length if c == 'topic' else 32})" for c in ready.columns)
    ready.write.mode("append").option("createTableColumnTypes", types).jdbc(url, table, properties=properties or {})


def create_catalog_table(spark: SparkSession, name: str, location: str, deliveries: bool = False) -> None:
    """Create a Spark SQL table with the result layout at ``location``, if wanted with a column for deliveries."""
    columns = [*RESULT_COLUMNS, DELIVERY] if deliveries else RESULT_COLUMNS
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(f'{c} STRING' for c in columns)}) USING parquet LOCATION '{location}'")


def catalog_append(rows: DataFrame, name: str, delivery: str | None = None) -> None:
    """Append rows without nulls to a Spark SQL table with an ``INSERT INTO``."""
    spark = rows.sparkSession
    view, ready = f"_append_{name}", _prepared(rows, delivery)
    ready.createOrReplaceTempView(view)
    columns = ", ".join(ready.columns)
    spark.sql(f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {view}")
    spark.catalog.dropTempView(view)


def append(
    rows: DataFrame, table: str, url: str | None = None, properties: dict[str, str] | None = None, delivery: str | None = None
) -> None:
    """Append to ``table`` over JDBC when there is a ``url``, else to the Spark SQL table of that name."""
    if url:
        jdbc_append(rows, url, table, properties, delivery)
    else:
        catalog_append(rows, table, delivery)


def read_back(
    spark: SparkSession,
    table: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    columns: list[str] = RESULT_COLUMNS,
) -> DataFrame:
    """The table that :func:`append` writes to, as string columns."""
    if not url:
        spark.catalog.refreshTable(table)  # streams append in sessions of their own
    rows = spark.read.jdbc(url, table, properties=properties or {}) if url else spark.table(table)
    return rows.select(*[F.col(c).cast("string").alias(c) for c in columns])
