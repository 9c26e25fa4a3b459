"""Record decoding and topic assignment against a plain-Python reading of the log."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from topicpulse.plans import logs, streams

SETS = ("sf0.001", "odd")


def _log_rows(folder):
    return pq.read_table(os.path.join(folder, "topic_log.parquet")).to_pylist()


def _decode(value):
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def _query_topics(folder, query_id=1):
    queries = pq.read_table(os.path.join(folder, "keyword_queries.parquet")).to_pylist()
    text = next(q["query"] for q in queries if q["query_id"] == query_id)
    return set(text.split(" OR "))


@pytest.mark.parametrize("table_set", SETS)
def test_message_decode_matches_python_decoding(spark, tables_root, table_set):
    folder = os.path.join(tables_root, table_set)
    want = Counter((r["topic"], _decode(r["value"])) for r in _log_rows(folder) if r["value"] is not None)
    got = Counter(tuple(r) for r in logs.message_decode(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("table_set", SETS)
def test_topic_subscribe_reads_partition_zero_from_offset_one(spark, tables_root, table_set):
    folder = os.path.join(tables_root, table_set)
    topics = _query_topics(folder)
    want = {
        (r["topic"], r["partition"], r["offset"], _decode(r["value"]))
        for r in _log_rows(folder)
        if r["topic"] in topics and r["partition"] == 0 and r["offset"] >= 1
    }
    rows = streams.topic_subscribe(spark, folder).collect()
    assert len(rows) == len({(r.topic, r.partition, r.offset) for r in rows})
    assert {tuple(r) for r in rows} == want


def test_topic_subscribe_default_assignment_reads_everything(spark, tables_root):
    folder = os.path.join(tables_root, "odd")
    topics = _query_topics(folder)
    want = {(r["topic"], r["partition"], r["offset"]) for r in _log_rows(folder) if r["topic"] in topics}
    rows = streams.topic_subscribe(spark, folder, first_offset=None).collect()
    assert {(r.topic, r.partition, r.offset) for r in rows} == want


def test_assignment_coverage_counts_what_the_subscription_reads(spark, tables_root):
    folder = os.path.join(tables_root, "odd")
    coverage = logs.assignment_coverage(spark, folder).collect()
    read = Counter({(r.topic, r.partition): r.read for r in coverage if r.read})
    subscribed = Counter((r.topic, r.partition) for r in streams.topic_subscribe(spark, folder).collect())
    assert read == subscribed
    assert all(r.records == r.read + r.skipped for r in coverage)
    assert all(r.read == 0 for r in coverage if r.partition != 0)
