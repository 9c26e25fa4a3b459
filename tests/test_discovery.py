"""Trending words, influence of accounts and sentiment learned from clear posts."""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np
import pytest

from tests.tables import write_tables
from topicpulse.operators import trends
from topicpulse.operators.influence import influence
from topicpulse.operators.trends import trending
from topicpulse.plans import discovery
from topicpulse.schemas import POST_LINKS


def _solved(names, links):
    """Influence by solving the linear equations directly."""
    at = {name: i for i, name in enumerate(names)}
    moves = np.zeros((len(names), len(names)))
    for source, target, n in links:
        moves[at[target], at[source]] += n
    sums = moves.sum(axis=0)
    moves = np.where(sums > 0, moves / np.where(sums > 0, sums, 1), 1 / len(names))
    found = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, found))


@pytest.mark.parametrize("shape", ["random", "ring", "star", "none"])
def test_influence_solves_its_equations(spark, shape):
    rng = random.Random(3)
    names = [f"a{i}" for i in range(60)]
    pairs = {
        "random": {(rng.choice(names[:40]), rng.choice(names[:50])) for _ in range(120)},
        "ring": {(names[i], names[(i + 1) % 7]) for i in range(7)},
        "star": {(name, "a0") for name in names[1:30]} | {("a0", "a1")},
        "none": set(),
    }[shape]
    links = [(a, b, rng.randrange(1, 5)) for a, b in sorted(pairs) if a != b]
    accounts = spark.createDataFrame([(n,) for n in names], "author string")
    rows = influence(accounts, spark.createDataFrame(links, "source string, target string, n long")).collect()
    expected = _solved(names, links)
    assert {r.account: r.influence for r in rows} == {n: pytest.approx(v, rel=1e-3) for n, v in expected.items()}
    assert {r.account: r.links_in for r in rows} == {n: sum(k for _, b, k in links if b == n) for n in names}
    assert len({r.influence for r in rows if r.links_in == 0}) <= 1


def test_influence_counts_links_between_known_accounts_once(spark, scratch):
    posts = [(1, "ann", "en", "a"), (2, "bo", "en", "b"), (3, "bo", "en", "c"), (4, None, "en", "d"), (5, "cy", "fr", "e"), (6, "ann", "en", "f")]
    folder = write_tables(spark, scratch, posts=posts)
    links = [(2, "reply", 1), (2, "reply", 1), (3, "repost", 1), (4, "reply", 1), (5, "reply", 1), (6, "reply", 1), (6, "reply", 99)]
    spark.createDataFrame(links, POST_LINKS).write.parquet(f"{folder}/post_links.parquet")
    rows = {r.author: r for r in discovery.account_influence(spark, folder).collect()}
    assert {a: r.links_in for a, r in rows.items()} == {"ann": 2, "bo": 0}
    assert rows["ann"].influence + rows["bo"].influence == pytest.approx(1)


def test_trending_words_need_an_active_week_before(spark):
    day = lambda n: dt.date(2026, 3, n)
    posts = [(day(1), a, "rain rain") for a in ("ann", "bo")] + [(day(8), a, "Snow rain") for a in ("ann", "bo", "cy")]
    posts += [(day(8), "cy", "snow"), (day(8), None, "hail"), (day(16), "ann", "fog")]
    rows = trending(spark.createDataFrame(posts, "day date, author string, text string")).collect()
    expected = 2 * 3 / 2
    assert sorted((r.day, r["rank"], r.word, r.accounts, r.before, r.score) for r in rows) == [
        (day(8), 1, "snow", 3, 0, 3.0),
        (day(8), 2, "rain", 3, 2, (3 - expected) / (expected + 1) ** 0.5),
    ]


def test_trending_words_of_more_posts_take_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr("topicpulse.operators.sizing.POSTS_PER_TASK", 2, raising=False)
    plans, save = [], trends.saved

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(df)

    monkeypatch.setattr(trends, "saved", planned)
    folder = write_tables(spark, scratch, posts=[(i, f"a{i}", "en", "rain") for i in range(40)])
    assert discovery.trending_words(spark, folder).collect() == []
    assert {n for plan in plans for n in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)} == {"21"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def _mood_posts():
    """Made-up posts: sunny ones are scored positive, delayed ones negative."""
    rng = random.Random(1)
    fill = ["tea", "road", "shop", "desk", "lamp"]
    clear = [(i, f"a{i}", "en", f"{rng.choice(fill)} " + ("good great sunny!" if i % 3 else "bad awful Delayed") + f" x{i}") for i in range(90)]
    return clear + [(100, "bo", "en", "so sunny"), (101, "bo", "en", "delayed, again"), (102, "bo", "en", " "), (103, "bo", "en", "good")]


@pytest.mark.parametrize("embedded", [True, False])
def test_posts_without_listed_words_lean_as_clear_posts_do(spark, scratch, monkeypatch, embedded):
    if not embedded:
        monkeypatch.setattr("topicpulse.plans.inputs.inline_from_lines", lambda lines: None)
        monkeypatch.setattr("topicpulse.operators.scoring.inline_lexicon", lambda lexicon: None)
    folder = write_tables(spark, scratch, posts=_mood_posts(), positive=["good", "great"], negative=["bad", "awful"])
    found = {r.post_id: r.positive for r in discovery.learned_post_sentiment(spark, folder).collect()}
    assert set(found) == {100, 101, 102}
    assert found[100] > 0.7 and found[101] < 0.3 and found[102] == 0.5


def test_without_clear_posts_nothing_leans(spark, scratch):
    folder = write_tables(spark, scratch, posts=[(1, "ann", "en", "tea"), (2, "bo", "en", "good good tea")])
    assert [tuple(r) for r in discovery.learned_post_sentiment(spark, folder).collect()] == [(1, 0.5)]
