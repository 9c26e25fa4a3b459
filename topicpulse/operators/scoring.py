"""Lexicon scoring of post texts.

A token is a piece of the text split on the space character.  It hits a
lexicon entry when its lower-case form equals the entry exactly.  ``pos`` and
``neg`` count hits of +1 and -1 entries; every occurrence counts and there is
no negation or weighting.

The default plan embeds the merged lexicon in the query as two hash sets and
counts hits with array expressions: each row is scored where it is read, with
no shuffle and no token rows.  A lexicon too large to embed is joined
instead: tokens are exploded and joined to the lexicon, then counted per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import lowered, tokens
from topicpulse.operators.lexicon import InlineLexicon, inline_lexicon
from topicpulse.operators.sizing import maybe_broadcast


def score_columns(lower_col: str, lex: InlineLexicon) -> tuple[Column, Column]:
    """``(pos, neg)`` Columns for the column ``lower_col`` holding lower-cased text."""
    return lex.count_hits(lower_col, "pos"), lex.count_hits(lower_col, "neg")


def score(
    df: DataFrame,
    lexicon: DataFrame | InlineLexicon,
    key: list[str],
    text: str = "text",
    lower_col: str | None = None,
) -> DataFrame:
    """Add ``pos`` and ``neg`` to every row of ``df``.

    ``key`` must identify a row of ``df``; it is only used when the lexicon is
    too large to embed and scoring falls back to a join.  ``lower_col`` names an
    already lower-cased copy of the text, to lower-case only once.
    """
    lex = inline_lexicon(lexicon)
    if lex is not None:
        if lower_col:
            pos, neg = score_columns(lower_col, lex)
            return df.withColumn("pos", pos).withColumn("neg", neg)
        pos, neg = score_columns("_lt", lex)
        return df.withColumn("_lt", lowered(text)).withColumn("pos", pos).withColumn("neg", neg).drop("_lt")
    lower_text = F.col(lower_col) if lower_col else lowered(text)
    return _score_by_join(df, lexicon, key, lower_text)


def _score_by_join(df: DataFrame, lexicon: DataFrame, key: list[str], lower_text: Column) -> DataFrame:
    # Rows sharing a key are copies with the same text: score one of them.
    texts = df.select(*key, lower_text.alias("_lt")).dropDuplicates(key)
    words = texts.select(*key, F.explode(tokens("_lt")).alias("word")).where(F.col("word") != "")
    hits = words.join(maybe_broadcast(lexicon), "word").groupBy(*key).agg(
        F.count_if(F.col("polarity") > 0).alias("pos"),
        F.count_if(F.col("polarity") < 0).alias("neg"),
    )
    return (
        df.join(hits, key, "left")
        .withColumn("pos", F.coalesce("pos", F.lit(0)).cast("long"))
        .withColumn("neg", F.coalesce("neg", F.lit(0)).cast("long"))
    )


def tokenize(posts: DataFrame) -> DataFrame:
    """One row per non-empty token: ``post_id, position, token, word``.

    Positions count from 0 before empty pieces are dropped; ``word`` is the
    token's lower-case form.
    """
    return (
        posts.select("post_id", F.posexplode(tokens("text")).alias("position", "token"))
        .where(F.col("token") != "")
        .select(
            "post_id",
            F.col("position").cast("int").alias("position"),
            "token",
            lowered("token").alias("word"),
        )
    )


def lexicon_match(token_rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokens whose lower-case form is a lexicon entry: ``post_id, position, token, polarity``."""
    return token_rows.join(maybe_broadcast(lexicon), "word").select(
        "post_id", "position", "token", "polarity"
    )


def with_matched_words(df: DataFrame, lexicon: DataFrame | InlineLexicon, key: list[str], out: str = "words") -> DataFrame:
    """Add the ``text`` column's tokens that hit the lexicon, in order and original case, space-joined.

    ``key`` must identify a row of ``df``; it is only used when the lexicon is
    too large to embed and its entries are joined to the tokens.
    """
    lex = inline_lexicon(lexicon)
    if lex is not None:
        return df.withColumn(out, lex.matched_tokens("text"))
    each = df.select(*key, F.posexplode(tokens("text")).alias("_at", "_token")).where(F.col("_token") != "")
    hits = each.join(lexicon.select(F.col("word").alias("_word")), lowered("_token") == F.col("_word"))
    found = hits.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("_at", "_token"))).alias("_hits"))
    joined = df.join(found, key, "left")
    return joined.withColumn(out, F.coalesce(F.array_join("_hits._token", " "), F.lit(""))).drop("_hits")
