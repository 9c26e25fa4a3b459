"""Keyword routing: a post goes to every listed keyword its lower-cased text contains.

Routing is by substring (``raining`` and ``brain`` route to ``rain``); a
keyword listed twice routes twice; a keyword repeated in the text adds no
copy.  The keywords of a query are few: they are broadcast, and each post is
tested against each.  Larger keyword tables are joined on one character n-gram of each
keyword, the one that the fewest posts contain, and only what shares it is tested.
A table larger than a broadcast may be is routed in parts, one scan each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import lowered
from topicpulse.operators.sizing import MAX_BROADCAST_ROWS, maybe_broadcast, rows_within

LOWER = "_lower"
#: Up to this many keywords, testing each is faster than cutting texts into n-grams.
FEW_KEYWORDS = 200
GRAM = 4


def with_lower(posts: DataFrame, text: str = "text") -> DataFrame:
    return posts.withColumn(LOWER, lowered(text))


def _route_chunk(posts: DataFrame, keywords: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    kw = F.broadcast(keywords.withColumnRenamed("topic", "_kw"))
    cond = F.col(LOWER).contains(F.col("_kw"))
    for c in on:
        cond = cond & (posts[c] == kw[c])
    joined = posts.join(kw, cond, how)
    for c in on:
        joined = joined.drop(kw[c])
    return joined.withColumnRenamed("_kw", "topic")


def _grams(text: str, length: int) -> Column:
    """All pieces of ``text`` with ``length`` characters, overlapping ones too."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))


def _route_by_gram(posts: DataFrame, keywords: DataFrame, on: list[str]) -> DataFrame:
    """Route to the keywords that share their rarest n-gram with a post and are in it as a whole.

    A keyword shorter than GRAM characters is its own n-gram.
    """
    size = F.least(F.length("topic"), F.lit(GRAM))
    sizes = sorted(r.n for r in keywords.select(size.alias("n")).distinct().collect())
    if not sizes:  # no keyword at all
        return _route_chunk(posts, keywords, on)
    pieces = lambda text: F.array_distinct(F.concat(*[_grams(text, n) for n in sizes]))
    of_keyword = F.coalesce(*[F.when(size == n, _grams("topic", n)) for n in sizes])
    possible = keywords.select(*on, "position", "topic", F.explode(F.array_distinct(of_keyword)).alias("_gram"))
    in_posts = posts.select(F.explode(pieces(LOWER)).alias("_gram"))
    used = in_posts.join(maybe_broadcast(possible.select("_gram").distinct()), "_gram")
    counts = used.groupBy("_gram").agg(F.count(F.lit(1)).alias("_posts"))
    rarity = F.struct(F.coalesce("_posts", F.lit(0)), "_gram")
    chosen = possible.join(counts, "_gram", "left").groupBy(*on, "position", "topic").agg(F.min_by("_gram", rarity).alias("_gram"))
    # At most one row per keyword, and the caller bounds those.
    routed = posts.withColumn("_gram", F.explode(pieces(LOWER))).join(F.broadcast(chosen), ["_gram", *on])
    return routed.where(F.col(LOWER).contains(F.col("topic"))).drop("_gram")


def route(
    posts: DataFrame,
    keywords: DataFrame,
    on: list[str] | None = None,
    chunk_rows: int = MAX_BROADCAST_ROWS,
    keep_unrouted: bool = False,
    few: int = FEW_KEYWORDS,
) -> DataFrame:
    """One row per (post row, listed keyword it contains), with ``topic, position``.

    ``posts`` must carry the lower-cased text (see :func:`with_lower`).
    ``keywords`` has ``position, topic`` and, for several queries at once, the
    equi-join columns named in ``on`` (such as ``query_id``).  With
    ``keep_unrouted`` a post row that matches no keyword is kept with a
    null topic and position.
    """
    on = on or []
    if rows_within(keywords, min(few, chunk_rows)) is not None:
        return _route_chunk(posts, keywords, on, "left" if keep_unrouted else "inner")

    # Chunks are hash buckets sized to about 80% of the bound, so no window
    # ever orders the whole keyword table in one task.
    chunks = 1 if rows_within(keywords, chunk_rows) is not None else -(-keywords.count() * 5 // (4 * chunk_rows))
    bucketed = keywords.withColumn("_chunk", F.pmod(F.xxhash64(*on, "position", "topic"), F.lit(chunks)))
    parts = [_route_by_gram(posts, bucketed.where(F.col("_chunk") == c).drop("_chunk"), on) for c in range(chunks)]
    if keep_unrouted:
        # Every post row once more with no keyword, so rows that match nothing survive.
        none = {c: F.lit(None).cast(keywords.schema[c].dataType) for c in ("topic", "position")}
        parts.append(posts.withColumns(none))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keyword_search(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct post_ids whose lower-cased text contains any keyword; any language."""
    hits = with_lower(posts.select("post_id", "text").where(F.col("text").isNotNull()))
    return route(hits, keywords.select("position", "topic")).select("post_id").distinct()


def keyword_pairs(routed: DataFrame) -> DataFrame:
    """Posts per pair of distinct keywords (a < b) that one post mentions together.

    ``routed`` has one row per (post_id, topic).  Each post's pairs are built
    from its own sorted keyword array, bounded by the query's keyword count, so
    no self-join is needed.
    """
    per_post = routed.groupBy("post_id").agg(
        F.array_sort(F.collect_set("topic")).alias("_kws")
    )
    pairs = per_post.select(
        F.explode(
            F.flatten(
                F.transform(
                    "_kws",
                    lambda a, i: F.transform(
                        F.slice("_kws", i + 2, F.greatest(F.size("_kws") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")),
                    ),
                )
            )
        ).alias("_p")
    )
    return pairs.groupBy("_p.keyword_a", "_p.keyword_b").agg(F.count(F.lit(1)).alias("posts"))
