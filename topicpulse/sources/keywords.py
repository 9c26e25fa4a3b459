"""Keyword lists of saved search queries.

A query such as ``coffee OR rain OR train`` is split on exactly ``" OR "``.
Pieces are kept verbatim: not trimmed, lower-cased or de-duplicated, so a
keyword listed twice routes twice and one with capitals never matches the
lower-cased text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = " OR "


def keyword_table(queries: DataFrame) -> DataFrame:
    """One row per keyword of each query: ``query_id, position, topic``."""
    return queries.select(
        "query_id",
        F.posexplode(F.split(F.col("query"), SEPARATOR, -1)).alias("position", "topic"),
    ).select("query_id", F.col("position").cast("int").alias("position"), "topic")


def query_keywords(queries: DataFrame, query_id: int) -> DataFrame:
    """Keywords of one saved query: ``position, topic``, repeats kept."""
    return keyword_table(queries.where(F.col("query_id") == F.lit(query_id))).select(
        "position", "topic"
    )
