"""Streaming laws: per-batch totals, restart, re-delivery and lexicon refresh."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.tables import write_tables
from topicpulse.operators.logs import latest_commits
from topicpulse.plans import live, streams
from topicpulse.plans.inputs import Inputs
from topicpulse.schemas import POSTS, SEARCH_POLLS
from topicpulse.sources.tables import stream_table
from topicpulse.sinks import ledger, sql
from topicpulse.streaming import commits, landing, offsets, sentiment
from topicpulse.streaming.runner import run_available

H = dt.datetime(2026, 3, 1, 10)


def _log(rows):
    out = []
    for i, (topic, hour, text) in enumerate(rows):
        value = None if text is None else (text if isinstance(text, bytes) else text.encode("utf-8"))
        out.append((topic, 0, i, None, value, H + dt.timedelta(hours=hour, minutes=i), 0))
    return out


# Made-up topic-log messages: two hours of "cat", a repeat, a null and a bad byte.
LOG = _log(
    [
        ("cat", 0, "good good"),
        ("cat", 0, "bad"),
        ("cat", 1, "good"),
        ("dog", 1, "love"),
        ("dog", 2, None),
        ("dog", 2, b"great \xff bad"),
    ]
)


def _by_key(df):
    return {(r.batch_start, r.topic): (r.pos, r.neg) for r in df.collect()}


def test_totals_restart_each_batch(spark, scratch):
    folder = write_tables(spark, scratch, topic_log=LOG + [LOG[0]])
    got = _by_key(streams.microbatch_sentiment(spark, folder, files_per_batch=1))
    assert got == {
        (H, "cat"): (2, 1),
        (H + dt.timedelta(hours=1), "cat"): (1, 0),
        (H + dt.timedelta(hours=1), "dog"): (1, 0),
        (H + dt.timedelta(hours=2), "dog"): (1, 1),
    }


def test_restart_and_redelivery_keep_each_batch_once(spark, scratch):
    folder = write_tables(spark, scratch, topic_log=LOG)
    expected = _by_key(streams.microbatch_sentiment(spark, folder, files_per_batch=1))
    for hour in ("2026-03-01 10:00:00", "2026-03-01 11:00:00", "2026-03-01 12:00:00"):
        assert _by_key(streams.sentiment_stream_restart(spark, folder, stop_hour=hour, files_per_batch=1)) == expected
    assert _by_key(streams.sink_upsert(spark, folder, files_per_batch=1)) == expected
    running = {r.topic: (r.messages, r.pos, r.neg) for r in streams.running_topic_sentiment(spark, folder, files_per_batch=1).collect()}
    assert running == {"cat": (3, 3, 1), "dog": (2, 2, 1)}


def test_delivery_in_other_batches_changes_nothing(spark, scratch):
    folder = write_tables(spark, scratch, topic_log=LOG)
    fn = sentiment.sentiment_batch_fn(f"{scratch}/sink", Inputs(spark, folder).scoring_lexicon)
    log = Inputs(spark, folder).table("topic_log")
    expected = None
    for name, parts in {"in two": ["offset < 2", "offset >= 2"], "at once": ["true"], "turned": ["offset >= 1", "offset < 3"]}.items():
        for part in parts:
            log.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
            run_available(stream_table(spark, f"{scratch}/{name}", "topic_log"), f"{scratch}/{name}-cp", fn)
        got = _by_key(sentiment.read_sink(spark, f"{scratch}/sink"))
        expected = expected or got
        assert got == expected and got[(H, "cat")] == (2, 1)
    sentiment.compact_sink(spark, f"{scratch}/sink", f"{scratch}/compact")
    assert _by_key(sentiment.read_sink(spark, f"{scratch}/compact")) == expected


def test_counted_offsets_take_a_row_for_each_gap_not_each_record(spark):
    gaps = {500, 501, 70_000}
    records = spark.range(100_000).where(~F.col("id").isin(gaps)).select(
        F.lit("cat").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset")
    )
    ranges = offsets.offset_ranges(records.union(records.where("offset % 7 = 0")))
    found = sorted((r.first_offset, r.last_offset) for r in ranges.collect())
    assert found == [(0, 499), (502, 65_535), (65_536, 69_999), (70_001, 99_999)]
    more = records.union(spark.createDataFrame([("cat", 0, 70_000), ("cat", 1, 3), ("dog", 0, 3)], records.schema))
    left = offsets.outside_ranges(more, ranges).collect()
    assert sorted(map(tuple, left)) == [("cat", 0, 70_000), ("cat", 1, 3), ("dog", 0, 3)]
    parts = [offsets.offset_ranges(records.where(F.col("offset") % 3 == i)) for i in range(3)]
    assert sorted((r.first_offset, r.last_offset) for r in offsets.merged_ranges(parts[0].union(parts[1]).union(parts[2])).collect()) == found


def test_lexicon_change_applies_from_next_batch(spark, scratch):
    folder = write_tables(spark, scratch, topic_log=LOG)
    lists = {"current": Inputs(spark, folder).table("word_lists")}
    sink, landed, checkpoint = f"{scratch}/sink", f"{scratch}/landing", f"{scratch}/cp"
    from topicpulse.operators.lexicon import inline_from_lines

    fn = sentiment.sentiment_batch_fn(sink, lambda: inline_from_lines(lists["current"]), reload_each_batch=True)
    log = Inputs(spark, folder).table("topic_log")
    log.where(F.col("timestamp") < F.lit(H + dt.timedelta(hours=1))).write.parquet(landed)
    run_available(stream_table(spark, landed, "topic_log"), checkpoint, fn)
    lists["current"] = spark.createDataFrame(
        [("positive", 1, "bad"), ("negative", 1, "worse")], "list_name string, line_no int, line string"
    )
    log.where(F.col("timestamp") >= F.lit(H + dt.timedelta(hours=1))).write.mode("append").parquet(landed)
    run_available(stream_table(spark, landed, "topic_log"), checkpoint, fn)
    got = _by_key(sentiment.read_sink(spark, sink))
    assert got[(H, "cat")] == (2, 1)
    assert got[(H + dt.timedelta(hours=1), "cat")] == (0, 0)
    assert got[(H + dt.timedelta(hours=2), "dog")] == (1, 0)


# Made-up fetches of three posts; the third is fetched again, later, by an earlier poll.
FETCHES = [
    (1, "ann", "en", "cat", 2, dt.datetime(2026, 3, 1, 2)),
    (1, "ann", "en", "cat", 1, dt.datetime(2026, 3, 1, 1)),
    (2, "bo", "en", "dog", 3, dt.datetime(2026, 3, 1, 3)),
    (2, "bo", "en", "dog", 1, dt.datetime(2026, 3, 1, 3)),
    (3, "cy", "en", "old", 2, dt.datetime(2026, 3, 1, 2)),
    (3, "cy", "en", "new", 1, dt.datetime(2026, 3, 1, 4)),
]


def test_stream_post_dedupe_keeps_first_arrival(spark, scratch):
    folder = write_tables(spark, scratch, posts=FETCHES)
    got = {r.post_id: (r.poll_id, r.text) for r in streams.stream_post_dedupe(spark, folder).collect()}
    assert got == {1: (1, "cat"), 2: (1, "dog"), 3: (2, "old")}


def test_repeats_in_later_batches_emit_nothing(spark, scratch):
    posts = Inputs(spark, write_tables(spark, scratch, posts=FETCHES)).posts
    emitted = []
    for hour in (1, 2, 3, 4):
        posts.where(F.hour("fetched_at") == hour).write.mode("append").parquet(f"{scratch}/landing")
        stream = landing.first_arrivals(stream_table(spark, f"{scratch}/landing", "posts"))
        keep = lambda batch, _: emitted.extend((hour, r.post_id, r.poll_id, r.text) for r in batch.collect())
        run_available(stream, f"{scratch}/cp", keep, output_mode="update")
    assert sorted(emitted) == [(1, 1, 1, "cat"), (2, 3, 2, "old"), (3, 2, 1, "dog")]


def test_posts_landed_in_several_batches_equal_one_landing(spark, tables_root, scratch):
    small = os.path.join(tables_root, "sf0.001")
    src = Inputs(spark, small)
    src.posts.repartition(3).write.parquet(f"{scratch}/posts.parquet")
    src.table("search_polls").write.parquet(f"{scratch}/search_polls.parquet")
    one = streams.posts_landing(spark, small).collect()
    three = streams.posts_landing(spark, scratch, files_per_batch=1).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, three))
    assert len({r.post_id for r in one}) == len(one)


def test_landing_leaves_other_parts_of_the_posts_table_alone(spark, scratch):
    polls = spark.createDataFrame([(1,), (2,)], "poll_id long")
    fn = landing.posts_landing_fn(lambda: polls, f"{scratch}/posts", part_ids=10)
    at = dt.datetime(2026, 3, 1)
    # Made-up posts: ids 1 and 2 share a part, id 15 is in the next one.
    rows = lambda poll, *ids: spark.createDataFrame([(i, poll, "ann", "en", f"v{poll}", at, at) for i in ids], POSTS)
    fn(rows(1, 1, 2, 15), 0)
    fn(rows(2, 2), 1)
    fn(rows(2, 2), 1)  # the batch runs again
    versions = {os.path.relpath(f, f"{scratch}/posts/table") for f in glob.glob(f"{scratch}/posts/table/part=*/batch_id=*")}
    assert versions == {"part=0/batch_id=0", "part=1/batch_id=0", "part=0/batch_id=1"}
    got = {r.post_id: (r.text, r.polls) for r in landing.read_posts(spark, f"{scratch}/posts").collect()}
    assert got == {1: ("v1", 1), 2: ("v2", 2), 15: ("v1", 1)}


def test_kafka_options_assign_partitions_and_offsets():
    import json

    from topicpulse.sources.kafka import kafka_options

    # Made-up broker address for the test; no connection is made.
    opts = kafka_options("broker:9092", ["cat", "dog"], {"cat": {0: 1, 2: 5}, "dog": {0: 1}, "eel": {0: 1}})
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert json.loads(opts["assign"]) == {"cat": [0, 2], "dog": [0]}
    assert json.loads(opts["startingOffsets"]) == {"cat": {"0": 1, "2": 5}, "dog": {"0": 1}}
    every = kafka_options("broker:9092", ["cat", "dog"], None)
    assert every["subscribe"] == "cat,dog" and every["startingOffsets"] == "earliest"
    assert "assign" not in every


def test_running_totals_with_late_bound_drops_only_late_records(spark, scratch):
    folder = write_tables(spark, scratch, topic_log=LOG)
    log = Inputs(spark, folder).table("topic_log")
    lexicon = Inputs(spark, folder).scoring_lexicon()
    landed, checkpoint, out = f"{scratch}/landing", f"{scratch}/cp", f"{scratch}/out"

    def keep(batch, batch_id):
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    def run():
        stream = stream_table(spark, landed, "topic_log")
        run_available(sentiment.running_totals(stream, lexicon, late_after="1 hour"), checkpoint, keep, "update")

    # The first landing reaches hour 2, so the watermark moves to hour 1.
    log.where(F.col("offset") != 0).write.parquet(landed)
    run()
    # A repeat of a landed record, and the hour-0 record that now arrives late.
    log.where(F.col("offset").isin(0, 3)).write.mode("append").parquet(landed)
    run()
    got = {r.topic: (r.messages, r.pos, r.neg) for r in sentiment.latest_totals(spark.read.parquet(out)).collect()}
    assert got == {"cat": (2, 1, 1), "dog": (2, 2, 1)}


def test_an_hour_split_over_batches_keeps_all_its_messages(spark, scratch):
    folder = write_tables(spark, scratch, topic_log=LOG)
    log = Inputs(spark, folder).table("topic_log")
    fn = sentiment.sentiment_batch_fn(f"{scratch}/sink", Inputs(spark, folder).scoring_lexicon)
    for offset in (0, 1, 0, 2, 3, 5):  # the first record is archived twice, in different batches
        log.where(F.col("offset") == offset).write.mode("append").parquet(f"{scratch}/landing")
        records = stream_table(spark, f"{scratch}/landing", "topic_log")
        run_available(records, f"{scratch}/cp", fn)
    got = _by_key(sentiment.read_sink(spark, f"{scratch}/sink"))
    assert got == _by_key(streams.microbatch_sentiment(spark, folder))
    assert got[(H, "cat")] == (2, 1)


def test_running_totals_do_not_depend_on_how_the_lexicon_is_looked_up(spark, scratch):
    folder = write_tables(spark, scratch, topic_log=LOG)
    src = Inputs(spark, folder)
    log = src.table("topic_log")
    rows = [sorted(map(tuple, sentiment.running_totals(log, lex).collect())) for lex in (src.scoring_lexicon(), src.lexicon())]
    assert rows[0] == rows[1] and rows[0]


def test_a_consumer_resumes_after_its_latest_commit(spark, scratch):
    log = Inputs(spark, write_tables(spark, scratch, topic_log=LOG)).table("topic_log")
    lexicon = Inputs(spark, scratch).scoring_lexicon()
    # Made-up commits: "cat" was read up to offset 2, "dog" never.
    before = spark.createDataFrame([("cat", 0, 1)], "topic string, partition int, next_offset long")
    run = commits.resume_batch_fn("sink", before, lexicon, f"{scratch}/sink", f"{scratch}/commits")
    for batch, offsets in enumerate([(0, 1, 3), (2, 4, 5), (2, 4, 5)]):  # the last batch is delivered twice
        run(log.where(F.col("offset").isin(*offsets)), min(batch, 1))
    got = {r.topic: tuple(r)[2:] for r in commits.resumed_totals(spark, f"{scratch}/sink", before).collect()}
    assert got == {"cat": (1, 2, 1, 1, 3), "dog": (None, 2, 2, 1, 6)}
    committed = spark.read.schema(commits.COMMITS_SCHEMA).parquet(f"{scratch}/commits")
    after = latest_commits(committed, "sink")
    assert {r.topic: r.next_offset for r in after.collect()} == {"cat": 3, "dog": 6}
    again = commits.partition_totals(log, after, lexicon).collect()
    assert len(again) == 2 and all(r.messages == r.pos == r.neg == 0 for r in again)


def test_an_append_that_fails_before_its_commit_counts_once(spark, scratch, monkeypatch):
    sql.create_catalog_table(spark, "ledger_test", f"{scratch}/table", deliveries=True)
    rows = spark.createDataFrame([("cat" * 2000, "1", "0", "t"), ("dog", None, "0", "t")], "topic string, sentimentPos string, sentimentNeg string, timestamp string")
    add = lambda batch: ledger.append_once(rows, "ledger_test", batch, f"{scratch}/ledger")
    count = lambda: ledger.read_finished(spark, "ledger_test", f"{scratch}/ledger").count()
    with monkeypatch.context() as broken:
        broken.setattr(ledger, "finish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            add("0")
    assert count() == 0
    for batch, expected in (("0", 1), ("0", 1), ("1", 2)):
        add(batch)
        assert count() == expected
    assert sql.read_back(spark, "ledger_test").count() == 3
    spark.sql("DROP TABLE ledger_test")


def test_the_live_flow_goes_on_after_a_restart(spark, scratch):
    polls = [(p, 1, H, None, "ok", 200, None) for p in (1, 2)]
    folder = write_tables(spark, f"{scratch}/tables", posts=[(1, "ann", "en", "cat good"), (2, "bo", "en", "dog bad")], polls=polls)
    words = f"{scratch}/positive.txt"
    with open(words, "w") as file:
        file.write("good\n\nlove\n")
    sql.create_catalog_table(spark, "live_test", f"{scratch}/live_test", deliveries=True)
    settings = live.LiveSettings(interval="100 milliseconds", word_files=(words,), table="live_test")

    def run():
        queries = live.start_live(spark, folder, f"{scratch}/flow", settings)
        for query in queries:
            query.processAllAvailable()
            query.stop()
        return sorted(tuple(r)[:3] for r in sql.read_back(spark, "live_test").collect())

    first = [("cat", "1", "0"), ("dog", "0", "0")]
    assert run() == first
    assert run() == first
    later = spark.createDataFrame([(2, 2, "bo", "en", "dog good", H, H), (3, 2, "cy", "en", "dog love love", H, H)], POSTS)
    later.write.mode("append").parquet(f"{folder}/posts.parquet")
    assert run() == sorted([*first, ("dog", "2", "0")])
    spark.sql("DROP TABLE live_test")


def test_the_live_flow_takes_polls_that_land_while_it_runs(spark, scratch):
    polls = lambda *ids: [(p, 1, H, None, "ok", 200, None) for p in ids]
    folder = write_tables(spark, f"{scratch}/tables", posts=[(1, "ann", "en", "cat good")], polls=polls(1))
    sql.create_catalog_table(spark, "live_polls_test", f"{scratch}/live_polls_test", deliveries=True)
    settings = live.LiveSettings(interval="100 milliseconds", table="live_polls_test")

    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/{name}.parquet")

    # Made-up posts of later polls: one lands after its poll, two before theirs.
    post = lambda post_id, poll_id, text: (post_id, poll_id, "bo", "en", text, H, H)
    steps = [
        (lambda: None, 1),
        (lambda: (land("search_polls", polls(2), SEARCH_POLLS), land("posts", [post(2, 2, "dog good")], POSTS)), 2),
        (lambda: land("posts", [post(3, 3, "dog good"), post(9, 4, "cat good")], POSTS), 2),
        (lambda: land("search_polls", polls(3), SEARCH_POLLS), 3),
        (lambda: land("posts", [post(5, 2, "cat good")], POSTS), 4),
        (lambda: land("search_polls", polls(4), SEARCH_POLLS), 5),
    ]
    queries = live.start_live(spark, folder, f"{scratch}/flow", settings)
    try:
        for step, messages in steps:
            step()
            for query in queries:
                query.processAllAvailable()
            assert sum(int(r.sentimentPos) for r in sql.read_back(spark, "live_polls_test").collect()) == messages
    finally:
        for query in queries:
            query.stop()
    spark.sql("DROP TABLE live_polls_test")
