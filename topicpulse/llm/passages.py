"""Remove passages that repeat across the corpus.

A passage is a run of whole lines with at least PASSAGE_WORDS words. From each line on,
the shortest passage that begins there and the shortest one that ends there are looked
up. Every longer passage is covered by the shortest ones in it, so a repeated passage
is found up to its edges, however short its lines are and whatever stands around it.
All but the first (by document id and place) of equal passages go. The first place of a
line is never removed, so nothing is lost from the corpus.

Only built-in column functions run here. Passages are first counted by a short hash.
Those that may repeat are then compared by their SHA-256, so no text is shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.llm.frames import BROADCAST_ROWS, join_sized, read
from topicpulse.workspace import saved

PASSAGE_WORDS = 50


def _shortest_passages(lines: Column) -> Column:
    """The shortest passages that begin or end at each line, as first line * 2**32 + last line (from 1)."""
    # A line as long as a passage is one by itself, so its further words change nothing.
    n_words = lambda line: F.least(F.regexp_count(line, F.lit(r"\S+")), F.lit(PASSAGE_WORDS))
    line_of_word = F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i + 1, n_words(line))))

    def within(of: Column) -> Column:
        def passage(first: Column, i: Column) -> Column:
            """The lines of PASSAGE_WORDS words from word i on, if they begin or end with a line."""
            last = F.get(of, i + PASSAGE_WORDS - 1)
            begins = ~first.eqNullSafe(F.get(of, i - 1))
            ends = ~last.eqNullSafe(F.get(of, i + PASSAGE_WORDS))
            return F.when(last.isNotNull() & (begins | ends), F.shiftleft(first.cast("long"), 32) + last)

        return F.array_distinct(F.array_compact(F.transform(of, passage)))

    return F.flatten(F.transform(F.array(line_of_word), within))  # the array is made once, not for each word


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The passages to remove: ``doc_id``, ``_text`` (hash of the text), ``line`` and ``lines``.

    Passages may overlap. One that overlaps its own first place stays, so a text that
    repeats the same lines keeps a whole passage of them. Null texts have none.
    """
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("_text"), F.split("text", "\n", -1).alias("_lines"))
    each = texts.withColumn("_passages", _shortest_passages(F.col("_lines"))).withColumn("_passage", F.explode("_passages"))
    line = F.shiftright("_passage", 32).cast("int")
    lines = F.col("_passage").bitwiseAND(0xFFFFFFFF).cast("int") - line + 1
    text = F.array_join(F.slice("_lines", line, lines), "\n")
    passages = each.select(
        "doc_id", "_text", line.alias("line"), lines.alias("lines"), F.xxhash64(text).alias("_hash"), F.unhex(F.sha2(text, 256)).alias("_sha")
    )
    several = saved(passages.groupBy("_hash").count().where("count > 1").select("_hash"))
    known = saved(join_sized(passages, several, "_hash").drop("_hash"))
    first = known.groupBy("_sha").agg(F.min(F.struct("doc_id", "_text", "line")).alias("_first"), F.count("*").alias("_n"))
    found = join_sized(known, saved(first.where("_n > 1").drop("_n")), "_sha")
    same_text = F.col("doc_id").eqNullSafe(F.col("_first.doc_id")) & (F.col("_text") == F.col("_first._text"))
    return found.where(~same_text | (F.col("line") >= F.col("_first.line") + F.col("lines"))).select("doc_id", "_text", "line", "lines")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), the new ``text`` and the ``removed`` lines (from 1).

    A text without repeated passages is returned unchanged, a null text stays
    null, and a text that consists of nothing else becomes empty. Rows equal in
    ``doc_id`` and ``text`` are one document and keep or lose the same lines.
    """
    numbers = F.sequence("line", F.col("line") + F.col("lines") - 1)
    gone = repeated_passages(docs).select("doc_id", "_text", F.explode(numbers).alias("line"))
    gone = gone.groupBy("doc_id", "_text").agg(F.sort_array(F.collect_set("line")).alias("gone"))  # one text's lines
    gone = saved(gone.withColumnRenamed("doc_id", "_doc"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("_text"))
    same = (rows["_text"] == gone["_text"]) & rows["doc_id"].eqNullSafe(gone["_doc"])
    few = (gone.select(F.sum(F.size("gone"))).first()[0] or 0) <= BROADCAST_ROWS
    joined = rows.join(F.broadcast(gone) if few else gone, same, "left").select("row", "text", "gone")
    lines = F.when(F.col("gone").isNotNull(), F.split("text", "\n", -1))
    split = joined.withColumn("_lines", lines)
    left = F.array_except(F.sequence(F.lit(1), F.size("_lines")), "gone")
    text = F.array_join(F.transform(left, lambda i: F.get("_lines", i - 1)), "\n")
    return split.select(
        "row",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(text).alias("text"),
        F.coalesce("gone", F.array().cast("array<int>")).alias("removed"),
    )


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text`` and ``n_chars`` brought in line."""
    cleaned = remove_repeated_passages(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after the removal of repeated passages, and what was removed."""
    cleaned = remove_repeated_passages(read(spark, tables_dir, "documents"))
    return cleaned.select("row.doc_id", "text", F.size("removed").cast("long").alias("n_removed_lines"), "removed")
