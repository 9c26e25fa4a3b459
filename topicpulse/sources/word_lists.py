"""Word-list readers.

A word list is a text file with one entry per line.  Entries are kept verbatim:
no trimming, no case change, a trailing carriage return kept.  Empty lines are
skipped.  Entries of the positive list get polarity +1 and entries of the
negative list -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicpulse.operators.lexicon import require_list

POSITIVE = "positive"
NEGATIVE = "negative"
POLARITY = {POSITIVE: 1, NEGATIVE: -1}


def lexicon_load(
    word_lists: DataFrame,
    positive: str = POSITIVE,
    negative: str | None = NEGATIVE,
) -> DataFrame:
    """Entries of the word-list table: ``list_name, word, polarity``, repeats kept.

    ``word_lists`` holds the lines of the files (``list_name, line_no, line``).
    A missing positive list raises.  The negative list may have no lines, or be
    left out by passing ``negative=None``; both give no -1 entries.
    """
    names = [positive] + ([negative] if negative else [])
    require_list(word_lists, positive)
    polarity = F.when(F.col("list_name") == positive, F.lit(1)).otherwise(F.lit(-1))
    return word_lists.where(
        F.col("list_name").isin(names) & (F.col("line") != "")
    ).select("list_name", F.col("line").alias("word"), polarity.cast("int").alias("polarity"))


def read_word_list_files(
    spark: SparkSession, positive_path: str, negative_path: str | None = None
) -> DataFrame:
    """Read word-list text files into ``list_name, line_no, line`` rows.

    Lines are split on ``\\n`` only, so a trailing ``\\r`` stays in the entry.
    A missing path raises.  Lines are numbered in file order, one list in one
    task: word lists are files that people edit.
    """
    frames = []
    for name, path in ((POSITIVE, positive_path), (NEGATIVE, negative_path)):
        if path is None:
            continue
        lines = spark.read.option("lineSep", "\n").text(path)
        frames.append(
            lines.select(
                F.lit(name).alias("list_name"),
                F.monotonically_increasing_id().alias("_order"),
                F.col("value").alias("line"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    number = F.row_number().over(Window.partitionBy("list_name").orderBy("_order"))
    return out.select("list_name", number.alias("line_no"), "line")
