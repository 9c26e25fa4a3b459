"""Checks on saved-query keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.sources.keywords import keyword_table


def keyword_lint(queries: DataFrame) -> DataFrame:
    """Flag each keyword that can never match or that double counts.

    ``has_upper``: differs from its lower-case form, so it never matches the
    lower-cased text; ``edge_space``: starts or ends with a space; ``repeat``:
    an equal keyword sits earlier in the same query; ``empty``: the piece is ''.
    """
    kws = keyword_table(queries)
    first = kws.groupBy("query_id", "topic").agg(F.min("position").alias("_first"))
    return kws.join(first, ["query_id", "topic"]).select(
        "query_id",
        "position",
        "topic",
        (F.col("topic") != F.lower("topic")).alias("has_upper"),
        (F.col("topic").startswith(" ") | F.col("topic").endswith(" ")).alias("edge_space"),
        (F.col("position") > F.col("_first")).alias("repeat"),
        (F.col("topic") == "").alias("empty"),
    )
