"""Word lists: optional negative list, unusual entries, and any size."""

from __future__ import annotations

import pytest

from tests.tables import write_tables
from topicpulse.functions.text import decimal_count
from topicpulse.operators import lexicon, scoring
from topicpulse.plans import basic, sentiment, text
from topicpulse.plans.inputs import Inputs
from topicpulse.sources.word_lists import read_word_list_files


def test_negative_list_may_be_missing(spark, scratch):
    folder = write_tables(spark, scratch, negative=[])
    assert {r.polarity for r in basic.lexicon_load(spark, folder).collect()} == {1}
    assert all(r.neg == 0 for r in sentiment.topic_sentiment(spark, folder).collect())


def test_positive_list_has_to_be_there(spark, scratch):
    folder = write_tables(spark, scratch, positive=[])
    for job in (basic.lexicon_load, sentiment.topic_sentiment):
        with pytest.raises(FileNotFoundError):
            job(spark, folder).collect()


def test_traces_are_equal_for_embedded_and_joined_lexicons(spark, scratch, monkeypatch):
    folder = write_tables(spark, scratch)
    expected = sorted(map(tuple, text.score_trace(spark, folder).collect()))
    monkeypatch.setattr(lexicon.inline_lexicon, "__defaults__", (3,))
    monkeypatch.setattr(lexicon.inline_from_lines, "__defaults__", ("positive", "negative", 3))
    assert not isinstance(Inputs(spark, folder).scoring_lexicon(), lexicon.InlineLexicon)
    assert sorted(map(tuple, text.score_trace(spark, folder).collect())) == expected


def test_entries_are_taken_literally(spark):
    entries = ("${x}", "it's", "a\\b", "$5")
    posts = spark.createDataFrame([(1, "${x} it's a\\b $5 x")], "post_id long, text string")
    assert scoring.score(posts, lexicon.InlineLexicon(entries, ()), ["post_id"]).first().pos == 4


def test_counts_end_with_the_string(spark):
    rows = spark.createDataFrame([("5",), ("5\n",)], "n string")
    assert [r[0] for r in rows.select(decimal_count(rows.n)).collect()] == [5, None]


def test_word_list_files_of_several_splits(spark, scratch):
    words = [f"word{i}" for i in range(20_000)]
    with open(f"{scratch}/good.txt", "w") as file:
        file.write("\n".join(words))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_word_list_files(spark, f"{scratch}/good.txt").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in rows] == words and rows[-1].line_no == len(words)
