"""Bounds of the approximate jobs, sampling laws, and plan shape of the flagship."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from topicpulse.plans import sentiment, text
from topicpulse.plans.inputs import Inputs
from topicpulse.plans.sentiment import routed_copies, scored_copies


def _sf(root, name="sf0.01"):
    return os.path.join(root, name)


def test_approx_distinct_authors_within_five_percent(spark, tables_root):
    folder = _sf(tables_root)
    src = Inputs(spark, folder)
    exact = {
        r.topic: r.n
        for r in routed_copies(src.posts, src.keywords(1), extra=("author",))
        .where(F.col("author").isNotNull())
        .groupBy("topic")
        .agg(F.count_distinct("author").alias("n"))
        .collect()
    }
    approx = {r.topic: r.approx_authors for r in text.approx_distinct_authors(spark, folder).collect()}
    assert set(approx) == set(exact)
    for topic, n in exact.items():
        assert abs(approx[topic] - n) <= 0.05 * n


def test_approx_top_words_bounds(spark, tables_root):
    folder = _sf(tables_root)
    exact = {r.word: r.hits for r in text.word_hit_counts(spark, folder).collect()}
    total = sum(exact.values())
    got = {r.word: r.approx_hits for r in text.approx_top_words(spark, folder).collect()}
    for word, hits in exact.items():
        if hits >= 0.01 * total:
            assert word in got
        if hits < 0.005 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.005 * total


def test_approx_score_quantiles_ranks(spark, tables_root):
    folder = _sf(tables_root)
    src = Inputs(spark, folder)
    copies = scored_copies(src.posts, src.keywords(1), src.scoring_lexicon()).select("topic", "pos", "neg").collect()
    got = {r.topic: r for r in text.approx_score_quantiles(spark, folder).collect()}
    for topic in got:
        for col in ("pos", "neg"):
            values = sorted(getattr(c, col) for c in copies if c.topic == topic)
            n = len(values)
            for q in (50, 90, 99):
                v = getattr(got[topic], f"{col}_p{q}")
                lo = sum(1 for x in values if x < v) + 1
                hi = sum(1 for x in values if x <= v)
                target = q / 100 * n
                assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sampled_trace_is_a_reproducible_bernoulli_sample(spark, tables_root):
    folder = _sf(tables_root)
    full = {r.post_id: tuple(r) for r in text.score_trace(spark, folder).collect()}
    a = {r.post_id: tuple(r) for r in text.sampled_score_trace(spark, folder).collect()}
    b = {r.post_id: tuple(r) for r in text.sampled_score_trace(spark, folder).collect()}
    assert a == b
    assert all(full[k] == v for k, v in a.items())
    m = len(full)
    assert abs(len(a) - 0.01 * m) <= 4 * math.sqrt(0.01 * m)


def test_partitioning_does_not_change_totals(spark, tables_root):
    folder = _sf(tables_root, "sf0.001")
    src = Inputs(spark, folder)
    base = {tuple(r) for r in sentiment.topic_sentiment(spark, folder).collect()}
    for n in (1, 3, 7):
        copies = scored_copies(src.posts.repartition(n), src.keywords(1), src.scoring_lexicon())
        again = copies.groupBy("topic").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
        assert {tuple(r) for r in again.collect()} == base


def test_scores_agree_with_match_rows(spark, tables_root):
    folder = _sf(tables_root, "sf0.001")
    scores = {r.post_id: (r.pos, r.neg) for r in text.post_sentiment(spark, folder).collect()}
    counts = {}
    for r in text.lexicon_match(spark, folder).collect():
        pos, neg = counts.get(r.post_id, (0, 0))
        counts[r.post_id] = (pos + (r.polarity > 0), neg + (r.polarity < 0))
    for post_id, pn in scores.items():
        assert counts.get(post_id, (0, 0)) == pn


def test_flagship_plan_shape(spark, tables_root):
    df = sentiment.topic_sentiment(spark, _sf(tables_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text_plan = df._jdf.queryExecution().explainString(formatted)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "EqualTo(lang,en)" in text_plan and "IsNotNull(text)" in text_plan
    assert "ReadSchema: struct<post_id:bigint,poll_id:bigint,lang:string,text:string,fetched_at:timestamp>" in text_plan
    assert "Generate" not in text_plan.split("BroadcastExchange")[0] or "explode" not in text_plan.lower()


def test_token_jobs_scan_posts_once(spark, tables_root):
    for job in (text.lexicon_match, text.top_words_per_topic, text.word_hit_counts, text.approx_top_words):
        plan = job(spark, _sf(tables_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("fetched_at") and plan.count("Relation [post_id") == 1, job.__name__
