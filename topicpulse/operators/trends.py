"""Words that suddenly more accounts use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.text import lowered, tokens
from topicpulse.operators.ranking import top_k_per_group
from topicpulse.workspace import saved

DAYS_BEFORE = 7


def trending(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words of each day whose number of accounts rose most over the days before.

    ``posts`` has ``day``, ``author`` and ``text``. An account counts once per word
    and day, however often it posts. The expected number of accounts is that of
    the DAYS_BEFORE calendar days before, scaled to the accounts active on the
    day; ``score`` is the excess in units of its square root. Days without any
    account in the days before have no rows.
    """
    # The empty word stands for all accounts of the day.
    words = F.array_union(tokens(lowered("text")), F.array(F.lit("")))
    used = posts.where("author is not null and day is not null").select("day", "author", F.explode(words).alias("word"))
    counts = used.groupBy("day", "word").agg(F.count_distinct("author").alias("accounts"))
    earlier = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
    counts = saved(counts.withColumn("before", F.coalesce(F.sum("accounts").over(earlier), F.lit(0))))
    days = counts.where("word = '' and before > 0").select("day", F.col("accounts").alias("_all"), F.col("before").alias("_all_before"))
    expected = F.col("before") * F.col("_all") / F.col("_all_before")
    scored = counts.where("word <> ''").join(days, "day").withColumn("score", (F.col("accounts") - expected) / F.sqrt(expected + 1))
    ranked = top_k_per_group(scored, ["day"], [F.desc("score"), F.asc("word")], k, bucket_by=["word"])
    return ranked.select("day", "rank", "word", "accounts", "before", "score")
