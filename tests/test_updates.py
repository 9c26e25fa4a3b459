"""Tables that later landings change: totals with taken-back scores, ingest without gaps, posts before their polls."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.tables import write_tables
from topicpulse.operators.routing import route, with_lower
from topicpulse.plans import polls, sentiment, streams
from topicpulse.plans.inputs import Inputs
from topicpulse.sources.keywords import keyword_table
from topicpulse.sources.tables import stream_table
from topicpulse.streaming import changes, ingest, landing, search_index
from topicpulse.streaming.runner import run_available

DAY = dt.datetime(2026, 3, 1)

# Made-up fetches: post 1 is edited, post 2 loses its keyword, post 3 comes after higher ids, and
# poll 3 brings an older copy of post 1 than poll 2 did.
FETCHES = [
    (1, "ann", "en", "cat good", 1, DAY),
    (5, "bo", "en", "dog good", 1, DAY),
    (1, "ann", "en", "cat bad bad", 2, DAY + dt.timedelta(hours=5)),
    (1, "ann", "en", "cat love", 3, DAY + dt.timedelta(hours=2)),
    (3, "cy", "en", "cat dog", 3, DAY + dt.timedelta(hours=3)),
    (5, "bo", "en", "none", 4, DAY + dt.timedelta(hours=6)),
]
CHANGES = {(1, "cat", 1, 1, 0), (1, "dog", 1, 1, 0), (2, "cat", 0, -1, 2), (3, "cat", 1, 0, 0), (3, "dog", 1, 0, 0), (4, "dog", -1, -1, 0)}


@pytest.fixture()
def landed(spark, scratch):
    """The tables, and a function that lands the fetches of one poll."""
    src = Inputs(spark, write_tables(spark, f"{scratch}/tables", posts=FETCHES, query="cat OR dog"))

    def land(poll: int, to: str = "landing") -> None:
        src.posts.where(F.col("poll_id") == poll).coalesce(1).write.mode("append").parquet(f"{scratch}/{to}")

    return src, land


def test_totals_equal_a_full_run_after_every_landing(spark, scratch, landed):
    src, land = landed
    for order in ([1, 2, 3, 4], [3, 1, 4, 2]):
        name = "".join(map(str, order))
        fn = changes.changes_batch_fn(src.keywords(), src.scoring_lexicon(), f"{scratch}/base{name}")
        for n, poll in enumerate(order, start=1):
            land(poll, name)
            run_available(stream_table(spark, f"{scratch}/{name}", "posts"), f"{scratch}/cp{name}", fn)
            if n in (2, 4):
                copies = sentiment.scored_copies(src.posts.where(F.col("poll_id").isin(order[:n])), src.keywords(), src.scoring_lexicon())
                full = copies.groupBy("topic").agg(F.count("*"), F.sum("pos"), F.sum("neg"))
                assert sorted(changes.current_totals(spark, f"{scratch}/base{name}").collect()) == sorted(full.collect())
        assert set(map(tuple, changes.read_changes(spark, f"{scratch}/base{name}").collect())) == CHANGES


def test_posts_that_arrive_after_higher_ids_are_published_once(spark, scratch, landed):
    src, land = landed
    stragglers = {r.post_id for r in polls.straggler_posts(spark, src.tables_dir).collect()}
    assert stragglers == {3}
    fn = ingest.gapless_batch_fn(keyword_table(src.table("keyword_queries")), lambda: src.table("search_polls"), f"{scratch}/ingest")
    for poll in (1, 2, 3, 4):
        land(poll)
        run_available(stream_table(spark, f"{scratch}/landing", "posts"), f"{scratch}/cp", fn)
    copies = spark.read.parquet(f"{scratch}/ingest/copies").select("poll_id", "topic", "post_id")
    expected = [(1, "cat", 1), (1, "dog", 5), (3, "cat", 3), (3, "dog", 3)]
    assert sorted(map(tuple, copies.collect())) == expected
    assert sorted(map(tuple, streams.gapless_ingest(spark, src.tables_dir).drop("query_id").collect())) == expected


def test_a_post_that_lands_before_its_poll_ends_up_in_the_table(spark, scratch, landed):
    src, land = landed
    known = {"polls": src.table("search_polls").where("poll_id <> 3")}
    fn = landing.posts_landing_fn(lambda: known["polls"], f"{scratch}/posts")
    for poll in (3, 4):
        land(poll)
        run_available(stream_table(spark, f"{scratch}/landing", "posts"), f"{scratch}/cp", fn)
        known["polls"] = src.table("search_polls")
    assert {r.post_id for r in landing.read_posts(spark, f"{scratch}/posts").collect()} == {1, 3, 5}


def test_routing_by_rarest_piece_gives_the_same_copies(spark):
    r = random.Random(1)
    text = lambda n: "".join(r.choices("ab cé😀\n", k=n))
    posts = with_lower(spark.createDataFrame([(i, text(40)) for i in range(200)] + [(200, "")], "post_id long, text string"))
    words = [text(r.randint(1, 7)) for _ in range(300)] + ["", "ab", "ab", "İ"]
    keywords = spark.createDataFrame(list(enumerate(words)), "position int, topic string")
    rows = lambda **how: sorted((x.post_id, x.position, x.topic) for x in route(posts, keywords, **how).collect())
    expected = rows(few=1000)
    assert expected == sorted((p.post_id, i, w) for p in posts.collect() for i, w in enumerate(words) if w in p._lower)
    assert rows() == expected
    assert rows(chunk_rows=100) == expected


def test_large_batches_are_indexed_in_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr("topicpulse.operators.sizing.POSTS_PER_TASK", 2, raising=False)
    plans, write = [], search_index.overwrite_partitions

    def planned(df, *to):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *to)

    monkeypatch.setattr(search_index, "overwrite_partitions", planned)
    posts = [(i, "ann", "en", "late train" if i % 2 else "train") for i in range(40)]
    rows = streams.post_search(spark, write_tables(spark, f"{scratch}/tables", posts=posts), ("late",), 50).collect()
    assert [r.post_id for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, 40, 2))
    assert {n for plan in plans for n in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)} == {"21"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_searches_follow_new_copies_and_open_few_files(spark, scratch, landed):
    src, land = landed
    base = f"{scratch}/index"
    find = lambda *searches: [(r.search, r.post_id) for r in search_index.search(spark, base, list(searches), 5).orderBy("search", "rank").collect()]
    results = []
    for poll in (1, 2, 3, 4):
        land(poll)
        run_available(stream_table(spark, f"{scratch}/landing", "posts"), f"{scratch}/cp", search_index.index_batch_fn(base))
        results.append(find("GOOD cat", "bad"))
    assert results[0] == [("GOOD cat", 1), ("GOOD cat", 5)]
    assert results[1] == [("GOOD cat", 5), ("GOOD cat", 1), ("bad", 1)]
    assert results[3] == [("GOOD cat", 3), ("GOOD cat", 1), ("bad", 1)]
    assert find("cat good") == [("cat good", post) for _, post in results[3][:2]] and find("nowhere", " ") == []
    entries = search_index.entries_of(spark, base, ["bad"])
    stored = spark.read.parquet(f"{base}/entries")
    read = {f for f in stored.inputFiles() if f"folder={entries.first().folder}/" in f}
    assert 0 < len(read) < len(stored.inputFiles())
    filters = entries._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "folder" in filters


def test_searches_skip_pages_of_other_words(spark, scratch):
    # Made-up posts: every ninth is about a delay, and each has words of its own. Ids repeat, and some texts are missing.
    posts = [(i, "ann", "en", None if i % 100 == 7 else f"a{i} b{i} c{i} y{i} z{i} train {'delay' if i % 9 == 0 else 'x'}") for i in range(12_000)]
    src = Inputs(spark, write_tables(spark, f"{scratch}/tables", posts=posts + posts[:50]))
    search_index.index_batch_fn(f"{scratch}/index", folders=1)(src.posts.coalesce(1), 0)
    entries = search_index.entries_of(spark, f"{scratch}/index", ["delay"], folders=1)
    assert sorted(r.post_id for r in entries.collect()) == [i for i in range(0, 12_000, 9) if i % 100 != 7]
    stored = spark.read.parquet(f"{scratch}/index/entries")
    scan = entries._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < stored.count() / 10


def test_later_landings_find_their_parts_in_the_cached_posts(spark, scratch, landed, monkeypatch):
    src, _ = landed
    asked, touched = [], search_index.touched_parts

    def planned(posts, *where):
        asked.append(posts._jdf.queryExecution().executedPlan().toString())
        return touched(posts, *where)

    monkeypatch.setattr(search_index, "touched_parts", planned)
    index = search_index.index_batch_fn(f"{scratch}/index")
    for n, poll in enumerate((1, 2)):
        index(src.posts.where(F.col("poll_id") == poll), n)
    assert len(asked) == 2 and all("InMemoryTableScan" in plan for plan in asked)
    found = search_index.search(spark, f"{scratch}/index", ["good bad"], 5).collect()
    assert sorted(r.post_id for r in found) == [1, 5]
