"""A stored word index of posts, and searches that are answered from it.

The index lists, for each word, the posts that hold it, in folders by a hash of the word:
a search opens only the folders of its own words, and reads in them only the pages that
its words fall into. Landing posts adds to the index. When a newer copy of a post lands,
the entries of the older one stay in the files and are listed as replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.text import lowered, tokens
from topicpulse.operators.posts import english_posts, latest_rows
from topicpulse.operators.ranking import top_k_per_group
from topicpulse.operators.sizing import maybe_broadcast, small_tasks
from topicpulse.sinks.tables import newest_parts, overwrite_partitions, part_of, read_if_exists, touched_parts

FOLDERS = 32
#: Most words are in few posts: a search reads at least a page of each file for each of its words.
PAGE_ROWS = 2000
COPY = ["post_id", "poll_id"]
ENTRIES_SCHEMA = "word string, post_id long, poll_id long, times long, words long, folder int, batch_id long"
NEWEST_SCHEMA = "post_id long, poll_id long, fetched_at timestamp, words long, part long, batch_id long"
REPLACED_SCHEMA = "post_id long, poll_id long, batch_id long"
SIZES_SCHEMA = "posts long, words long, part long, batch_id long"
#: How fast repeats of a word stop adding, and how much long posts count less.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: str) -> Column:
    """The lower-cased words of a text, split on the space character only."""
    return F.filter(tokens(lowered(text)), lambda w: w != "")


def index_batch_fn(base: str, folders: int = FOLDERS) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that adds landed English posts to the index; a batch that runs again replaces its own rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        with small_tasks(batch) as tasks:
            add(batch, batch_id, max(8, tasks // 5))

    def add(batch: DataFrame, batch_id: int, pieces: int) -> None:
        number = F.lit(batch_id).cast("long")
        landed = latest_rows(english_posts(batch).select(*COPY, "fetched_at", "text"), ["post_id"])
        landed = landed.withColumn("text", words_of("text")).persist()
        narrow = landed.select(*COPY, "fetched_at", F.size("text").cast("long").alias("words"))
        before = touched_parts(narrow, f"{base}/newest", NEWEST_SCHEMA, batch_id)
        stored = None if before is None else newest_parts(before).select(narrow.columns)
        newest = narrow if stored is None else latest_rows(stored.union(narrow).distinct(), ["post_id"])
        newest = newest.withColumn("part", part_of()).persist()
        try:
            new = landed
            if stored is not None:
                new = landed.join(newest.select(*COPY), COPY, "left_semi").join(stored.select(*COPY), COPY, "left_anti")
                replaced = stored.join(newest.select(*COPY), COPY, "left_anti").select(*COPY)
                overwrite_partitions(replaced.withColumn("batch_id", number), f"{base}/replaced", ["batch_id"])
            each = new.select(*COPY, F.size("text").cast("long").alias("words"), F.explode("text").alias("word"))
            entries = each.groupBy("word", *COPY, "words").agg(F.count("*").alias("times"))
            entries = entries.withColumn("folder", F.pmod(F.xxhash64("word"), F.lit(folders)).cast("int")).withColumn("batch_id", number)
            # The second key spreads a word that is in most posts, over more tasks in a larger batch.
            spread = entries.repartition("folder", F.pmod("post_id", F.lit(pieces))).sortWithinPartitions("folder", "word")
            overwrite_partitions(spread, f"{base}/entries", ["folder", "batch_id"], PAGE_ROWS)
            sizes = newest.groupBy("part").agg(F.count("*").alias("posts"), F.sum("words").alias("words"))
            overwrite_partitions(sizes.withColumn("batch_id", number), f"{base}/sizes", ["part", "batch_id"])
            overwrite_partitions(newest.withColumn("batch_id", number), f"{base}/newest", ["part", "batch_id"])
        finally:
            newest.unpersist()
            landed.unpersist()

    return run


def entries_of(spark: SparkSession, base: str, words: list[str], folders: int = FOLDERS) -> DataFrame:
    """The index entries of the newest copies that hold one of ``words``."""
    asked = spark.createDataFrame([(w,) for w in words], "word string")
    wanted = [r.f for r in asked.select(F.pmod(F.xxhash64("word"), F.lit(folders)).cast("int").alias("f")).distinct().collect()]
    stored = spark.read.schema(ENTRIES_SCHEMA).parquet(f"{base}/entries")
    entries = stored.where(F.col("folder").isin(wanted) & F.col("word").isin(words))
    replaced = read_if_exists(spark, f"{base}/replaced", REPLACED_SCHEMA)
    return entries if replaced is None else entries.join(maybe_broadcast(replaced.select(*COPY).distinct()), COPY, "left_anti")


def search(spark: SparkSession, base: str, searches: list[str], k: int) -> DataFrame:
    """The ``k`` most relevant posts for each search: ``search, rank, post_id, score``.

    A post scores for each different word of the search that it holds: more for rare words,
    for repeats, and in short posts. Case and order of the words don't matter.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words_of("search"))).alias("word")).collect()
    result = "search string, rank int, post_id long, score double"
    totals = newest_parts(spark.read.schema(SIZES_SCHEMA).parquet(f"{base}/sizes")).agg(F.sum("posts"), F.sum("words")).first()
    if not asked or not totals[0]:
        return spark.createDataFrame([], result)
    posts, mean_words = totals[0], totals[1] / totals[0]
    entries = entries_of(spark, base, sorted({r.word for r in asked}))
    holding = {r.word: r["count"] for r in entries.groupBy("word").count().collect()}  # a number per word asked for
    weights = [(r.search, r.word, float(holding[r.word])) for r in asked if r.word in holding]
    weighted = spark.createDataFrame(weights, "search string, word string, holding double")
    rarity = F.log(1 + (posts - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("words") / mean_words
    score = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
    scored = entries.join(F.broadcast(weighted), "word").groupBy("search", "post_id").agg(F.round(F.sum(score), 6).alias("score"))
    best = top_k_per_group(scored, ["search"], [F.desc("score"), F.asc("post_id")], k, ["post_id"])
    return best.select("search", "rank", "post_id", "score")
