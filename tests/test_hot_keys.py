"""Latest-copy picks and chunked routing stay exact when one key holds most rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from topicpulse.operators.posts import latest_copy_rows, latest_rows
from topicpulse.operators.routing import route, with_lower

T0 = dt.datetime(2026, 3, 1)
COPY_SCHEMA = "post_id long, poll_id long, fetched_at timestamp, position int, topic string, pos long"


def _copies(seed: int = 7):
    """One hot post with 400 fetches, a few ordinary posts, ties and unrouted fetches."""
    rng = random.Random(seed)
    rows = []
    for poll in range(1, 401):
        fetched = T0 + dt.timedelta(minutes=rng.randrange(0, 300))
        for pos in rng.sample([0, 1, 2], rng.randrange(0, 3)):
            rows.append((1, poll, fetched, pos, f"k{pos}", rng.randrange(0, 5)))
        if rng.random() < 0.2:
            rows.append((1, poll, fetched, None, None, 0))
    for post in range(2, 12):
        for poll in rng.sample(range(1, 30), 3):
            fetched = T0 + dt.timedelta(minutes=rng.randrange(0, 5))
            pos = rng.choice([0, 1, None])
            rows.append((post, poll, fetched, pos, None if pos is None else f"k{pos}", rng.randrange(0, 5)))
    # The newest fetch of post 12 routes nowhere, so its older routed fetch must not count.
    rows.append((12, 1, T0, 0, "k0", 3))
    rows.append((12, 2, T0 + dt.timedelta(hours=1), None, None, 0))
    # Post 13's newest fetch time is shared by two polls; the greater poll_id wins.
    rows.append((13, 5, T0, 1, "k1", 1))
    rows.append((13, 9, T0, 0, "k0", 2))
    return rows


def _brute_latest_copy(rows):
    newest = {}
    for r in rows:
        newest[r[0]] = max(newest.get(r[0], (r[2], r[1])), (r[2], r[1]))
    out = {}
    for r in rows:
        if (r[2], r[1]) == newest[r[0]] and r[3] is not None:
            out[(r[0], r[3])] = r
    return sorted(out.values(), key=lambda r: (r[0], r[3]))


def test_latest_copy_rows_matches_brute_force(spark):
    rows = _copies()
    df = spark.createDataFrame(rows, COPY_SCHEMA).repartition(8)
    got = latest_copy_rows(df, ["post_id"], ["position"]).collect()
    want = _brute_latest_copy(rows)
    key = lambda r: (r[0], r[3])
    assert [tuple(r) for r in sorted(got, key=key)] == want


def test_latest_rows_matches_brute_force(spark):
    rows = [r for r in _copies(11) if r[3] is not None]
    df = spark.createDataFrame(rows, COPY_SCHEMA).repartition(8)
    got = {r.post_id: (r.fetched_at, r.poll_id) for r in latest_rows(df, ["post_id"]).collect()}
    want = {}
    for r in rows:
        want[r[0]] = max(want.get(r[0], (r[2], r[1])), (r[2], r[1]))
    assert got == want


def test_latest_copy_rows_plan_combines_before_the_shuffle(spark):
    df = spark.createDataFrame(_copies(), COPY_SCHEMA)
    plan = latest_copy_rows(df, ["post_id"], ["position"])._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange")
    assert first_exchange > 0
    assert "Aggregate" in plan[first_exchange:], plan


def test_chunked_routing_equals_one_broadcast(spark):
    # Made-up posts for the test, with keywords that overlap and repeat.
    posts = spark.createDataFrame(
        [(i, f"the cat sat by dog {i} and raincoat") for i in range(40)]
        + [(100, "no keyword here"), (101, "CAT caps only"), (102, None)],
        "post_id long, text string",
    )
    keywords = spark.createDataFrame(
        [(0, "cat"), (1, "dog"), (2, "rain"), (3, "cat"), (4, "Cat"), (5, "1 and"), (6, "zzz")],
        "position int, topic string",
    )
    lowered = with_lower(posts)
    cols = ["post_id", "position", "topic"]
    whole = sorted(tuple(r) for r in route(lowered, keywords).select(*cols).collect())
    chunked = sorted(tuple(r) for r in route(lowered, keywords, chunk_rows=2).select(*cols).collect())
    assert chunked == whole
    kept = route(lowered, keywords, chunk_rows=2, keep_unrouted=True)
    unrouted = {r.post_id for r in kept.where(F.col("topic").isNull()).collect()}
    assert {100, 101, 102} <= unrouted
