"""Phrase scoring and level shifts against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from tests.tables import write_tables
from topicpulse.operators.phrases import score_phrases, with_negations
from topicpulse.operators.shifts import hourly_shifts, segments
from topicpulse.plans import sentiment

# Made-up entries: phrases that overlap, one that is listed against its negation, and two that can't match.
ENTRIES = {"good": 1, "bad": -1, "very good": 1, "good at bad": -1, "no bad": -1, " good": -1, "a  b": 1}


def by_hand(text: str, entries: dict[str, int]) -> tuple[int, int, int]:
    words, at, pos, neg, phrases = text.split(" "), 0, 0, 0, 0
    while at < len(words):
        for size in range(min(5, len(words) - at), 0, -1):
            polarity = entries.get(" ".join(words[at : at + size]))
            if polarity and "" not in words[at : at + size]:
                pos, neg, phrases, at = pos + (polarity > 0), neg + (polarity < 0), phrases + (size > 1), at + size
                break
        else:
            at += 1
    return pos, neg, phrases


@pytest.mark.parametrize("inline_rows", [1000, 3])
def test_longest_phrases_count_once(spark, inline_rows):
    entries = {f"{n} {w}": -p for w, p in ENTRIES.items() for n in ("not", "no", "never")} | ENTRIES
    r = random.Random(1)
    texts = ["", " ", "good", "not  good"] + [" ".join(r.choices(["good", "bad", "very", "at", "not", "no", "a", "b", ""], k=12)) for _ in range(200)]
    lexicon = spark.createDataFrame(list(ENTRIES.items()), "word string, polarity int")
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, lower string")
    got = score_phrases(rows, with_negations(lexicon), ["id"], "lower", inline_rows).collect()
    assert {r.id: (r.pos, r.neg, r.phrases) for r in got} == {i: by_hand(t, entries) for i, t in enumerate(texts)}


def test_tokens_are_joined_only_where_a_phrase_begins(spark):
    # Made-up texts: one missing, one without a key, one that comes twice.
    texts = [(1, None), (None, "not good"), (2, "good no bad"), (2, "good no bad"), (3, ""), (4, "not")]
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, polarity int")
    scored = score_phrases(spark.createDataFrame(texts, "id int, lower string"), with_negations(lexicon), ["id"], "lower")
    got = [(r.id, r.pos, r.neg, r.phrases) for r in scored.collect()]
    assert got == [(1, None, None, None), (None, 0, 1, 1), (2, 2, 0, 1), (2, 2, 0, 1), (3, 0, 0, 0), (4, 0, 0, 0)]
    before, *joined = scored._jdf.queryExecution().optimizedPlan().toString().split("concat(")
    assert joined and before.endswith("IN (never,no,not) THEN CASE WHEN ")


def test_a_negated_word_counts_for_the_other_side(spark, scratch):
    posts = [(1, "ann", "en", "my cat is NOT good"), (2, "bo", "en", "cat never bad good"), (3, "cy", "en", "cat")]
    got = sentiment.phrase_sentiment(spark, write_tables(spark, scratch, posts=posts, query="cat OR dog")).collect()
    assert list(map(tuple, got)) == [("cat", 3, 2, 1, 2)]


def cost(x: np.ndarray, cuts: tuple[int, ...]) -> float:
    each = 4 * np.mean(np.diff(x) ** 2) / 2 * np.log(len(x))
    return sum(((part - part.mean()) ** 2).sum() + each for part in np.split(x, cuts))


def test_segments_cost_least_of_all():
    r = np.random.default_rng(1)
    for n in (5, 6, 9, 12):
        for _ in range(20):
            x = np.repeat(r.integers(-9, 9, 3), [n // 3, n // 3, n - 2 * (n // 3)]) + r.integers(0, 2, n).astype(float)
            found = segments(x, 3)
            every = [c for k in range(4) for c in itertools.combinations(range(3, n - 2), k) if all(b - a >= 3 for a, b in zip((0, *c), (*c, n)))]
            assert found[0] == 0 and tuple(found[1:]) in every
            assert cost(x, tuple(found[1:])) <= min(cost(x, c) for c in every) + 1e-6
    assert segments(np.full(500, 7.0), 24) == [0]


def test_a_jump_is_found_and_a_steady_series_has_none(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [("jump", start + dt.timedelta(hours=h), 1 + h % 2 + 20 * (h >= 100)) for h in range(200)]
    rows += [("steady", start + dt.timedelta(hours=h), 5) for h in range(200)] + [("gap", start, 4), ("gap", start + dt.timedelta(hours=9), 6)]
    got = hourly_shifts(spark.createDataFrame(rows, "topic string, hour timestamp, net long")).orderBy("topic", "start_hour").collect()
    assert list(map(tuple, got)) == [
        ("gap", start, 10, 1.0), ("jump", start, 100, 1.5), ("jump", start + dt.timedelta(hours=100), 100, 21.5), ("steady", start, 200, 5.0)
    ]
