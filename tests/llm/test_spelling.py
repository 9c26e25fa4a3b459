"""Near words and their forms against comparing all pairs of words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from topicpulse.llm.spelling import Acceptor, count_words, letter_runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_all_pairs(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_acceptor_lists_each_near_pair_once():
    r = random.Random(1)
    for _ in range(200):
        words = sorted({"".join(r.choices("abc", k=r.randint(1, 6))) for _ in range(r.randint(1, 50))})
        found = [tuple(sorted(p)) for p in Acceptor(words).near_pairs()]
        assert sorted(found) == [(a, b) for a in words for b in words if a < b and one_edit(a, b)]


@pytest.mark.parametrize("state_words", [20_000, 25])
def test_variants_match_all_pairs(spark, state_words):
    r = random.Random(2)
    words = {"".join(r.choices("aé", k=r.randint(7, 9))) for _ in range(150)} | {"z" * 3000, "z" * 3001, "a" * 7}
    counts = {w: r.choice([2, 3, 30, 400, 5000]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert set(map(tuple, spelling_variants(table, state_words=state_words).collect())) == by_all_pairs(counts)


def test_words_are_whole_runs_and_an_empty_table_has_none(spark):
    texts = [("Harbour HARBOUR_harbour harbours9 short",), ("",), (None,), ("ÉCLAIRS Éclairs",)]
    runs = spark.createDataFrame(texts, "text string").select(F.explode(letter_runs(F.col("text"), "A-Za-zÀ-ÿ")).alias("word"))
    assert sorted(map(tuple, count_words(runs).collect())) == [("harbour", 3), ("Éclairs", 2)]
    assert spelling_variants(count_words(runs.where("false"))).count() == 0
