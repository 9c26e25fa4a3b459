"""Routing, scoring, word-list and keyword rules on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.tables import GOLDEN_POSTS, write_tables
from topicpulse.functions.text import format_stamp, parse_stamp
from topicpulse.operators.lexicon import inline_from_lines, lexicon_merge
from topicpulse.plans import basic, sentiment, text
from topicpulse.plans.inputs import Inputs
from topicpulse.plans.sentiment import scored_copies
from topicpulse.operators.totals import topic_totals
from topicpulse.schemas import WORD_LISTS
from topicpulse.sources.word_lists import lexicon_load


def totals_of(df):
    return {r.topic: (r.pos, r.neg) for r in df.collect()}


def test_golden_posts_one_batch(spark, scratch):
    folder = write_tables(spark, scratch)
    assert totals_of(sentiment.topic_sentiment(spark, folder)) == {
        "cat": (4, 1),
        "dog": (5, 1),
        "fish": (0, 0),
    }


def test_golden_posts_without_negative_list(spark, scratch):
    folder = write_tables(spark, scratch, negative=[])
    src = Inputs(spark, folder)
    lex = inline_from_lines(src.table("word_lists"), negative=None)
    copies = scored_copies(src.posts, src.keywords(1), lex)
    assert totals_of(topic_totals(copies)) == {"cat": (5, 0), "dog": (5, 0), "fish": (0, 0)}


def test_repeated_keyword_doubles_totals(spark, scratch):
    folder = write_tables(spark, scratch, query="cat OR cat")
    assert totals_of(sentiment.topic_sentiment(spark, folder)) == {"cat": (8, 2)}


def test_score_trace_keeps_case_and_order(spark, scratch):
    folder = write_tables(spark, scratch)
    rows = {r.post_id: r for r in text.score_trace(spark, folder).collect()}
    assert rows[2].words == "GOOD good bad" and (rows[2].pos, rows[2].neg) == (2, 1)
    assert rows[8].words == "a+"
    assert rows[9].words == "" and (rows[9].pos, rows[9].neg) == (0, 0)
    assert 10 not in rows and 5 not in rows


def test_tokens_split_on_space_only(spark, scratch):
    folder = write_tables(spark, scratch)
    toks = text.tokenize(spark, folder).where(F.col("post_id") == 8).orderBy("position").collect()
    assert [t.token for t in toks] == ["dog", "good\nlove\tgreat", "a+"]
    toks7 = text.tokenize(spark, folder).where(F.col("post_id") == 7).orderBy("position").collect()
    # positions are counted before empty pieces are dropped
    assert [(t.position, t.token) for t in toks7] == [(0, "not"), (1, "good"), (3, "cat"), (4, "envious")]


def test_latest_fetch_stands_for_a_post(spark, scratch):
    # Made-up copies of one post: the later fetch has the other text.
    posts = [
        (1, "ann", "en", "cat good", 1, dt.datetime(2026, 3, 1, 1)),
        (1, "ann", "en", "cat bad bad", 2, dt.datetime(2026, 3, 1, 2)),
        (1, "ann", "en", None, 3, dt.datetime(2026, 3, 1, 3)),
    ]
    folder = write_tables(spark, scratch, posts=posts)
    assert totals_of(sentiment.topic_sentiment(spark, folder)) == {"cat": (0, 2)}


def test_word_lists_rules(spark, scratch):
    folder = write_tables(
        spark, scratch, positive=["Good", "good", "", "ok \r", "both"], negative=["both", "bad"]
    )
    entries = basic.lexicon_load(spark, folder).collect()
    assert ("positive", "ok \r", 1) in [tuple(r) for r in entries]
    assert all(r.word != "" for r in entries)
    merged = {r.word: r.polarity for r in basic.lexicon_merge(spark, folder).collect()}
    assert merged["both"] == -1 and merged["Good"] == 1 and merged["good"] == 1
    lex = inline_from_lines(Inputs(spark, folder).table("word_lists"))
    assert set(lex.negative) == {"both", "bad"} and "both" not in lex.positive


def test_missing_positive_list_raises(spark):
    lines = spark.createDataFrame([("negative", 1, "bad")], WORD_LISTS)
    with pytest.raises(FileNotFoundError):
        lexicon_load(lines)
    with pytest.raises(FileNotFoundError):
        inline_from_lines(lines)
    only_positive = spark.createDataFrame([("positive", 1, "good")], WORD_LISTS)
    assert lexicon_merge(lexicon_load(only_positive, negative=None)).count() == 1


def test_keyword_split_is_verbatim(spark, scratch):
    folder = write_tables(spark, scratch, query=" market OR garden  OR x or y")
    pieces = [r.topic for r in basic.keyword_table(spark, folder).orderBy("position").collect()]
    assert pieces == [" market", "garden ", "x or y"]
    lint = {r.topic: r for r in basic.keyword_lint(spark, folder).collect()}
    assert lint[" market"].edge_space and lint["garden "].edge_space and not lint["x or y"].has_upper


def test_stamp_format_and_parse(spark):
    df = spark.createDataFrame(
        [("2026-04-01 00:00:00.120",), ("2026-04-01 00:00:00.000",), ("2026-04-01 00:00:00.005",)], "s string"
    )
    got = [r.f for r in df.select(format_stamp(F.to_timestamp("s")).alias("f")).collect()]
    assert got == ["2026-04-01 00:00:00.12", "2026-04-01 00:00:00.0", "2026-04-01 00:00:00.005"]
    parsed = (
        spark.createDataFrame([("2026-03-02 04:06:50.38",), ("2026-13-02 04:06:50.38",), ("x",)], "s string")
        .select(F.unix_micros(parse_stamp(F.col("s"), "+01:00")).alias("u"))
        .collect()
    )
    expected = int(dt.datetime(2026, 3, 2, 3, 6, 50, 380000, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert [r.u for r in parsed] == [expected, None, None]


def test_golden_routing_rules(spark, scratch):
    folder = write_tables(spark, scratch)
    routed = {(r.topic, r.post_id) for r in sentiment.keyword_route(spark, folder).collect()}
    assert ("cat", 4) in routed  # 'education' contains 'cat'
    assert not any(p in (5, 6, 10) for _, p in routed)
    assert len([1 for t, p in routed if p == 2]) == 1
    search = {r.post_id for r in basic.keyword_search(spark, folder).collect()}
    assert 5 in search and 10 not in search  # any language; null text never matches


def test_golden_posts_are_all_made_up():
    assert len(GOLDEN_POSTS) == 10


def test_daily_trend_window_counts_calendar_days(spark):
    from topicpulse.operators.totals import daily_topic_trend

    day = lambda d, h=12: dt.datetime(2026, 3, d, h)
    copies = spark.createDataFrame(
        [("cat", day(1), 3, 1), ("cat", day(2), 1, 0), ("cat", day(2, 23), 0, 2), ("cat", day(9), 5, 0),
         ("dog", day(8), 0, 4)],
        "topic string, created_at timestamp, pos long, neg long",
    )
    rows = {(r.topic, r.day.day): r for r in daily_topic_trend(copies).collect()}
    assert rows[("cat", 2)].copies == 2 and rows[("cat", 2)].net == -1
    assert rows[("cat", 2)].net_7d == 1 and rows[("cat", 2)].copies_7d == 3
    # Day 2 is seven days before day 9, so it falls outside day 9's window.
    assert rows[("cat", 9)].copies_7d == 1 and rows[("cat", 9)].net_7d == 5
    assert rows[("cat", 9)].net_7d_mean == 5 / 7
    assert rows[("dog", 8)].net_7d == -4


def test_lexicon_coverage_by_lang(spark, scratch):
    # Made-up posts for the test; post 4's newer fetch moves it from "en" to "de".
    posts = [
        (1, "a", "en", "good  bad x"),
        (2, "b", "de", "gut good"),
        (3, "c", "xx", ""),
        (4, "d", "en", "love", 1),
        (4, "d", "de", "nein", 2),
        (5, "e", None, "good"),
    ]
    folder = write_tables(spark, scratch, posts=posts)
    rows = {r.lang: r for r in text.lexicon_coverage_by_lang(spark, folder).collect()}
    assert set(rows) == {"en", "de", "xx"}
    assert (rows["en"].posts, rows["en"].tokens, rows["en"].pos, rows["en"].neg) == (1, 3, 1, 1)
    assert rows["en"].hit_share == 2 / 3
    assert (rows["de"].posts, rows["de"].tokens, rows["de"].pos) == (2, 3, 1)
    assert rows["xx"].tokens == 0 and rows["xx"].hit_share is None


def test_share_of_voice_sums_to_one_per_day(spark):
    from topicpulse.operators.totals import share_of_voice

    copies = spark.createDataFrame(
        [("cat", dt.datetime(2026, 3, 1, 1)), ("cat", dt.datetime(2026, 3, 1, 23)), ("dog", dt.datetime(2026, 3, 1, 5)),
         ("dog", dt.datetime(2026, 3, 2, 0))],
        "topic string, created_at timestamp",
    )
    rows = {(r.day.day, r.topic): (r.copies, r.share) for r in share_of_voice(copies).collect()}
    assert rows == {(1, "cat"): (2, 2 / 3), (1, "dog"): (1, 1 / 3), (2, "dog"): (1, 1.0)}


def test_restating_the_sink_twice_changes_nothing(spark, tables_root):
    from pyspark.sql import functions as F

    from topicpulse.plans.audits import restated
    from topicpulse.plans.inputs import Inputs

    src = Inputs(spark, f"{tables_root}/sf0.001")
    since = F.lit("2026-03-20 00:00:00+00:00").cast("timestamp")
    once = restated(src.table("sentiment_log"), src.table("topic_log"), src.scoring_lexicon(), since)
    twice = restated(once, src.table("topic_log"), src.scoring_lexicon(), since)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
