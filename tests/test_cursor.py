"""Max-id cursor rounds: acceptance, monotone cursor and restart."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.tables import write_tables
from topicpulse.plans import basic, streams
from topicpulse.plans.inputs import Inputs
from topicpulse.streaming.ingest import accept_rounds, ingest_batch_fn, round_cursor_rows

T = dt.datetime(2026, 3, 1)


def _posts(rounds):
    rows = []
    for poll, ids in enumerate(rounds, start=1):
        for pid in ids:
            # Made-up posts; every text mentions the only keyword.
            rows.append((pid, f"a{pid}", "en", f"x post {pid}", poll, T + dt.timedelta(hours=poll)))
    return rows


def _polls(n):
    return [(p, 1, T + dt.timedelta(hours=p), None, "ok", 200, None) for p in range(1, n + 1)]


def test_example_rounds(spark, scratch):
    rounds = [[1, 2, 3], [3, 7], [], [4, 8]]
    posts = spark.createDataFrame(
        [(pid, poll, "en", f"x {pid}") for poll, ids in enumerate(rounds, 1) for pid in ids],
        "post_id long, poll_id long, lang string, text string",
    )
    accepted, cursors = accept_rounds(posts, 0)
    got = sorted((r.poll_id, r.post_id) for r in accepted.collect())
    assert got == [(1, 1), (1, 2), (1, 3), (2, 7), (4, 8)]
    assert {r.poll_id: r.cursor for r in cursors.collect()} == {1: 3, 2: 7, 4: 8}


def test_incremental_ingest_with_restarts(spark, scratch):
    rounds = [[1, 2, 3], [3, 7], [], [4, 8]]
    folder = write_tables(spark, scratch, posts=_posts(rounds), query="x", polls=_polls(4))
    ordered = write_tables(spark, f"{scratch}/ordered", posts=_posts(rounds[:1]), query="x", polls=_polls(4))
    for poll in (2, 4):  # one file a poll, landed one after another
        later = Inputs(spark, folder).posts.where(F.col("poll_id") == poll).coalesce(1)
        later.write.mode("append").parquet(f"{ordered}/posts.parquet")
    for tables, files in ((folder, None), (ordered, 1)):
        got = sorted((r.poll_id, r.post_id) for r in streams.incremental_ingest(spark, tables, files_per_batch=files).collect())
        assert got == [(1, 1), (1, 2), (1, 3), (2, 7), (4, 8)]


def test_max_id_cursor_never_falls(spark, scratch):
    folder = write_tables(spark, scratch, posts=_posts([[5, 9]]), query="x")
    assert basic.max_id_cursor(spark, folder, previous=100).first().max_id == 100
    assert basic.max_id_cursor(spark, folder, previous=0).first().max_id == 9


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=1, max_value=40), max_size=5), min_size=1, max_size=5))
def test_cursor_rounds_match_a_sequential_loop(spark, rounds):
    rows = [(pid, poll, "en", "x") for poll, ids in enumerate(rounds, 1) for pid in ids]
    if not rows:
        return
    posts = spark.createDataFrame(rows, "post_id long, poll_id long, lang string, text string")
    accepted, cursors = accept_rounds(posts, 0)
    cursor, expect, expect_cursors = 0, set(), {}
    for poll, ids in enumerate(rounds, 1):
        for pid in ids:
            if cursor == 0 or pid > cursor:
                expect.add((poll, pid))
        if ids:
            cursor = max([cursor, *ids])
            expect_cursors[poll] = cursor
    assert {(r.poll_id, r.post_id) for r in accepted.collect()} == expect
    got_cursors = {r.poll_id: r.cursor for r in cursors.collect()}
    assert got_cursors == expect_cursors
    ordered = [got_cursors[p] for p in sorted(got_cursors)]
    assert ordered == sorted(ordered)


def test_a_poll_split_over_batches_is_accepted_whole(spark, scratch):
    schema = "post_id long, poll_id long, lang string, text string"
    keywords = spark.createDataFrame([(0, "x")], "position int, topic string")
    rounds = spark.createDataFrame([(1,), (2,), (3,), (4,)], "poll_id long")
    maxima = f"{scratch}/maxima"
    batch = ingest_batch_fn(keywords, rounds, f"{scratch}/topics", f"{scratch}/copies", maxima)
    # Made-up polls: the second one's rows come in two batches, the third has none.
    batch(spark.createDataFrame([(2, 1, "en", "x"), (5, 2, "en", "x"), (9, 2, "en", "x")], schema), 0)
    batch(spark.createDataFrame([(3, 2, "en", "x"), (1, 2, "en", "x"), (7, 4, "en", "x"), (12, 4, "en", "x")], schema), 1)
    copies = spark.read.parquet(f"{scratch}/copies")
    assert sorted((r.poll_id, r.post_id) for r in copies.collect()) == [(1, 2), (2, 3), (2, 5), (2, 9), (4, 12)]
    cursors = {r.poll_id: r.cursor for r in round_cursor_rows(rounds, spark.read.parquet(maxima)).collect()}
    assert cursors == {1: 2, 2: 9, 3: 9, 4: 12}
