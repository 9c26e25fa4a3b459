"""Scoring with lexicon entries of several words, such as ``not good``.

Texts and entries are split on the space character only, and an entry matches tokens
that follow each other. From left to right, the longest entry that begins at a token
counts once and uses up its tokens. An entry with a space at an edge, or two in a row,
never matches, and neither does one that a text has with two spaces inside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import tokens
from topicpulse.operators.lexicon import inline_lexicon, sql_name, sql_string
from topicpulse.operators.sizing import MAX_INLINE_ROWS, maybe_broadcast

NEGATIONS = ("not", "no", "never")
_HITS = "array<struct<at: int, size: int, polarity: int>>"


def with_negations(lexicon: DataFrame, negations: tuple[str, ...] = NEGATIONS) -> DataFrame:
    """The lexicon and, with the opposite polarity, each entry after each negation, unless that is an entry itself."""
    before = F.explode(F.array(*map(F.lit, negations)))
    negated = lexicon.select(before.alias("negation"), "word", "polarity").select(
        F.concat_ws(" ", "negation", "word").alias("word"), (-F.col("polarity")).alias("polarity")
    )
    return lexicon.unionByName(negated.join(lexicon, "word", "left_anti"))


def phrase_table(lexicon: DataFrame) -> DataFrame:
    """The entries that can match, with their number of words: ``word, polarity, size``."""
    pieces = tokens("word")
    return lexicon.where(~F.array_contains(pieces, "")).select("word", "polarity", F.size(pieces).alias("size"))


def _phrase(pieces: str, at: str, size: int) -> str:
    """SQL for ``size`` tokens from place ``at`` on, joined by spaces; null beyond the end."""
    return "concat(" + ", ' ', ".join(f"get({pieces}, {at} + {i})" for i in range(size)) + ")"


def _listed(words: list[str]) -> str:
    return ", ".join(map(sql_string, words))


def _inline_hits(by_size: dict[int, tuple[list[str], list[str]]]) -> Column:
    """The longest entry at each token where there is one, with the entries written into the plan.

    Tokens are joined to phrases only where an entry of several words begins, which few tokens do.
    """

    def longest(sizes: list[int]) -> str:
        cases = []
        for size in sorted(sizes, reverse=True):
            for polarity, words in zip((1, -1), by_size[size]):
                if words:
                    hit = f"named_struct('at', i, 'size', {size}, 'polarity', {polarity})"
                    phrase = _phrase("_pieces", "i", size) if size > 1 else "t"
                    cases.append(f"WHEN {phrase} IN ({_listed(words)}) THEN {hit}")
        return f"CASE {' '.join(cases)} END"

    several = [size for size in by_size if size > 1]
    hits = [longest([1])] if 1 in by_size else []
    if several:
        begins = {word.split(" ")[0] for size in several for words in by_size[size] for word in words}
        hits.insert(0, f"CASE WHEN t IN ({_listed(sorted(begins))}) THEN {longest(several)} END")
    each = f"transform(_pieces, (t, i) -> coalesce({', '.join(hits)}))" if hits else f"CAST(array() AS {_HITS})"
    return F.expr(f"array_compact({each})")


def _joined_hits(df: DataFrame, table: DataFrame, key: list[str], sizes: list[int]) -> DataFrame:
    """The same for a lexicon of any size: the phrases of each length are joined with it."""
    each = df.select(*key, "_pieces", F.posexplode("_pieces").alias("_at", "_token"))
    phrases = F.array(*[F.struct(F.expr(_phrase("_pieces", "_at", n)).alias("word"), F.lit(n).alias("size")) for n in sizes])
    asked = each.select(*key, "_at", F.inline(phrases)).where("word is not null")
    found = asked.join(maybe_broadcast(table), ["word", "size"]).groupBy(*key, "_at").agg(
        F.max(F.struct("size", "polarity")).alias("_longest")
    )
    hit = F.struct(F.col("_at").alias("at"), "_longest.size", "_longest.polarity")
    hits = found.groupBy(*key).agg(F.array_sort(F.collect_list(hit)).cast(_HITS).alias("_hits"))  # one text's entries
    return df.join(hits, key, "left").withColumn("_hits", F.coalesce("_hits", F.array().cast(_HITS)))


def score_phrases(
    df: DataFrame, lexicon: DataFrame, key: list[str], lower_col: str, inline_rows: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Add ``pos``, ``neg`` and ``phrases``, the matches of several words, to each row.

    ``key`` has to identify a row; it is only used when the lexicon is too large to be
    written into the plan.
    """
    table = phrase_table(lexicon)
    rows = df.withColumn("_pieces", F.expr(f"split({sql_name(lower_col)}, ' ', -1)"))
    small = inline_lexicon(table, inline_rows)
    if small is None:
        sizes = sorted(r["size"] for r in table.select("size").distinct().collect())
        rows = _joined_hits(rows, table, key, sizes)
    else:
        by_size: dict[int, tuple[list[str], list[str]]] = {}
        for side, words in enumerate((small.positive, small.negative)):
            for word in words:
                by_size.setdefault(word.count(" ") + 1, ([], []))[side].append(word)
        rows = rows.withColumn("_hits", _inline_hits(by_size))
    none = F.struct(*[F.lit(0).alias(n) for n in ("free", "pos", "neg", "phrases")])

    def take(sums: Column, hit: Column) -> Column:
        more = {"pos": hit["polarity"] > 0, "neg": hit["polarity"] < 0, "phrases": hit["size"] > 1}
        counted = F.struct((hit["at"] + hit["size"]).alias("free"), *[(sums[n] + c.cast("int")).alias(n) for n, c in more.items()])
        return F.when(hit["at"] >= sums["free"], counted).otherwise(sums)

    rows = rows.withColumn("_sums", F.aggregate("_hits", none, take))
    counts = {n: F.col(f"_sums.{n}").cast("long") for n in ("pos", "neg", "phrases")}
    return rows.withColumns(counts).drop("_pieces", "_hits", "_sums")
