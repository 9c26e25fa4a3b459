"""Lexicon: merged word lists and checks on their entries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.operators.sizing import MAX_INLINE_ROWS


def lexicon_merge(entries: DataFrame, order: tuple[str, ...] = ("positive", "negative")) -> DataFrame:
    """One polarity per distinct entry; the later list in ``order`` wins.

    With the default order an entry in both lists is negative.  Entries that
    differ only in case or spacing stay distinct words.
    """
    rank = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        rank = F.when(F.col("list_name") == name, F.lit(i)).otherwise(rank)
    return entries.groupBy("word").agg(
        F.max_by("polarity", rank).cast("int").alias("polarity")
    )


def require_list(word_lists: DataFrame, name: str) -> None:
    """Raise unless the word-list table has lines of list ``name``."""
    if word_lists.where(F.col("list_name") == name).isEmpty():
        raise FileNotFoundError(f"word list not found: {name}")


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``; escapes also keep ``${name}`` from being substituted."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024") + "'"


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class InlineLexicon:
    """A merged lexicon small enough to embed in the plan as two hash sets.

    The sets are written into SQL expressions in one piece; Catalyst turns each
    ``IN`` list into a hash set, so a token lookup costs one hash probe.
    """

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    @property
    def words(self) -> tuple[str, ...]:
        return self.positive + self.negative

    @cached_property
    def _sets(self) -> dict[str, str]:
        return {
            "pos": ", ".join(sql_string(w) for w in self.positive),
            "neg": ", ".join(sql_string(w) for w in self.negative),
            "all": ", ".join(sql_string(w) for w in self.words),
        }

    def member(self, sql_value: str, which: str = "all") -> str:
        """SQL predicate: ``sql_value`` is an entry of the chosen set ('pos', 'neg', 'all')."""
        items = self._sets[which]
        return f"({sql_value} IN ({items}))" if items else "false"

    def count_hits(self, lower_col: str, which: str) -> Column:
        """Hits of the chosen set among the space-separated tokens of a lower-cased column."""
        tokens = f"split({sql_name(lower_col)}, ' ', -1)"
        return F.expr(f"CAST(size(filter({tokens}, t -> {self.member('t', which)})) AS BIGINT)")

    def polarity_of(self, col: str) -> Column:
        """+1, -1 or null for the entry named by column ``col``."""
        c = sql_name(col)
        return F.expr(
            f"CAST(CASE WHEN {self.member(c, 'neg')} THEN -1 WHEN {self.member(c, 'pos')} THEN 1 END AS INT)"
        )

    def is_entry(self, col: str) -> Column:
        return F.expr(self.member(sql_name(col)))

    def hits(self, text_col: str) -> Column:
        """Hitting tokens of ``text_col`` in order, as an array of ``tpos, token, word``."""
        each = f"transform(split({sql_name(text_col)}, ' ', -1), (t, i) -> struct(i AS tpos, t AS token, lower(t) AS word))"
        return F.expr(f"filter({each}, h -> {self.member('h.word')})")

    def matched_tokens(self, text_col: str) -> Column:
        """Tokens of ``text_col`` whose lower-case form is an entry, in order, space-joined."""
        tokens = f"split({sql_name(text_col)}, ' ', -1)"
        return F.expr(f"array_join(filter({tokens}, t -> {self.member('lower(t)')}), ' ')")


def inline_lexicon(lexicon: DataFrame, limit: int = MAX_INLINE_ROWS) -> InlineLexicon | None:
    """Collect a merged lexicon (``word, polarity``) of at most ``limit`` entries, else None."""
    if isinstance(lexicon, InlineLexicon):
        return lexicon
    rows = lexicon.limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    pos = tuple(sorted(r.word for r in rows if r.polarity > 0))
    neg = tuple(sorted(r.word for r in rows if r.polarity < 0))
    return InlineLexicon(pos, neg)


def inline_from_lines(
    word_lists: DataFrame,
    positive: str = "positive",
    negative: str | None = "negative",
    limit: int = MAX_INLINE_ROWS,
) -> InlineLexicon | None:
    """Build the embedded lexicon straight from word-list lines in one narrow job.

    Same rules as ``lexicon_load`` followed by ``lexicon_merge``: empty lines
    are skipped, entries are verbatim and the negative list wins.  A missing
    positive list raises; without a negative list there are no negative entries.
    Returns None when the lists exceed ``limit`` lines, so the caller joins the
    lexicon instead.
    """
    names = [positive] + ([negative] if negative else [])
    rows = (
        word_lists.where(F.col("list_name").isin(names))
        .select("list_name", "line")
        .limit(limit + 1)
        .collect()
    )
    require_list(word_lists, positive)
    if len(rows) > limit:
        return None
    neg = {r.line for r in rows if r.list_name == negative and r.line != ""}
    pos = {r.line for r in rows if r.list_name == positive and r.line != ""} - neg
    return InlineLexicon(tuple(sorted(pos)), tuple(sorted(neg)))


def lexicon_lint(word_lists: DataFrame, lists: tuple[str, str] = ("positive", "negative")) -> DataFrame:
    """One row per (list_name, line_no, issue) for lines that can never match or conflict.

    Issues: ``empty``; ``upper`` (differs from its lower-case form); ``space``
    (holds a space, tab or carriage return); ``repeat`` (an equal line has a
    smaller line number in the same list); ``both`` (equal to a line of the
    other list).
    """
    lines = word_lists.where(F.col("list_name").isin(list(lists))).select(
        "list_name", "line_no", "line"
    )
    first = lines.groupBy("list_name", "line").agg(F.min("line_no").alias("_first"))
    other = F.when(F.col("list_name") == lists[0], F.lit(lists[1])).otherwise(F.lit(lists[0]))
    in_other = (
        lines.where(F.col("line") != "")
        .select(F.col("list_name").alias("_other"), F.col("line").alias("_line"))
        .distinct()
        .withColumn("_both", F.lit(True))
    )
    flagged = (
        lines.join(first, ["list_name", "line"], "left")
        .join(
            in_other,
            (other == F.col("_other")) & (F.col("line") == F.col("_line")),
            "left",
        )
    )
    issues = F.array(
        F.when(F.col("line") == "", F.lit("empty")),
        F.when(F.col("line") != F.lower("line"), F.lit("upper")),
        F.when(F.col("line").rlike("[ \t\r]"), F.lit("space")),
        F.when(F.col("line_no") > F.col("_first"), F.lit("repeat")),
        F.when(F.col("_both").isNotNull(), F.lit("both")),
    )
    return flagged.select(
        "list_name", "line_no", "line", F.explode(issues).alias("issue")
    ).where(F.col("issue").isNotNull())
