"""Groups of linked posts, and the jobs built on them."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.tables import write_tables
from topicpulse.operators.groups import components
from topicpulse.plans import threads
from topicpulse.schemas import POST_LINKS


def _smallest_reachable(links):
    group = {x: {x} for link in links for x in link}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    return {x: min(g) for x, g in group.items() if len(g) > 1}


@pytest.mark.parametrize("shape", ["random", "chain", "star", "none"])
def test_components_match_a_plain_search(spark, shape):
    rng = random.Random(5)
    links = {
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(180)],
        "chain": [(i + 1, i) for i in range(60)] + [(3, 3), (5, 4)],
        "star": [(500, i) for i in range(200)],
        "none": [],
    }[shape]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: r.component for r in found} == _smallest_reachable(links)


# Made-up posts: 3 answers 2, which answers the unfetched 1; 4 and 5 repost 6; 7 stands alone.
POSTS = [
    (2, "ann", "en", "cat good"),
    (3, "ann", "en", "bad zesty"),
    (4, "bo", "en", "cat love zesty"),
    (5, "cy", "en", "cat love love"),
    (6, None, "fr", "cat love"),
    (7, "di", "en", "cat bad dull"),
]
LINKS = [(3, "reply", 2), (2, "reply", 1), (2, "reply", 1), (7, "reply", 7), (9, "reply", 8), (4, "repost", 6), (5, "repost", 6)]


@pytest.fixture()
def folder(spark, scratch):
    folder = write_tables(spark, scratch, posts=POSTS, query="cat OR dog")
    spark.createDataFrame(LINKS, POST_LINKS).write.parquet(f"{folder}/post_links.parquet")
    return folder


def test_threads_reach_through_posts_that_were_not_fetched(spark, folder):
    rows = threads.thread_sentiment(spark, folder).collect()
    assert [(r.thread_id, r.posts, r.authors, r.pos, r.neg) for r in rows] == [(1, 2, 1, 1, 1)]
    assert rows[0].first_at == rows[0].last_at == dt.datetime(2026, 3, 1)


def test_reposts_count_once(spark, folder):
    rows = threads.repost_discounted_sentiment(spark, folder).collect()
    assert [tuple(r) for r in rows] == [("cat", 4, 3, 2, 1)]


def test_words_lean_towards_the_posts_that_hold_them(spark, folder):
    rows = {r.word: (r.pos_posts, r.neg_posts, r.lean) for r in threads.lexicon_candidates(spark, folder).collect()}
    assert rows == {
        "cat": (3, 1, pytest.approx((4 / 4) / (2 / 3))),
        "zesty": (1, 1, pytest.approx((2 / 4) / (2 / 3))),
        "dull": (0, 1, pytest.approx((1 / 4) / (2 / 3))),
    }
