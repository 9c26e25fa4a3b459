"""Group spelling variants by composing finite-state machines.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
The vocabulary is held by minimised acceptors. Acceptor, one-edit transducer and the
acceptor again make a machine that accepts just the near pairs: until the edit both
sides are in the same state, after it they read the same letters. Its pairs are listed
for one initial state at a time, which is where the first letters of a word lead, so
vocabularies of any size are spread over the cluster.

A pair that differs in the first letters is found from the end: a second set of acceptors
reads the words backwards. An initial state with too many words behind it is taken one
letter further, and edits at that letter are found by a join on the rest of the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.frames import join_sized
from topicpulse.workspace import saved

#: Letters that lead to an initial state. Near words of twice as many and one more letters share them at one end.
FIRST = 3
SHORTEST = 2 * FIRST + 1
STATE_WORDS = 20_000
RARER = 10


class Acceptor:
    """The minimised acceptor of some words, given in sorted order."""

    def __init__(self, words: list[str]):
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        known: dict[tuple, int] = {}
        open_states: list[tuple[bool, dict[str, int]]] = [(False, {})]
        last = ""

        def close(depth: int) -> int:
            while True:
                final, arcs = open_states.pop()
                state = known.setdefault((final, *arcs.items()), len(self.arcs))
                if state == len(self.arcs):
                    self.final.append(final)
                    self.arcs.append(arcs)
                if len(open_states) <= depth:
                    return state
                open_states[-1][1][last[len(open_states) - 1]] = state

        for word in words:
            same = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                same += 1
            if len(open_states) > same + 1:
                state = close(same + 1)
                open_states[-1][1][last[same]] = state
            open_states += [(False, {}) for _ in word[same:]]
            open_states[-1] = (True, open_states[-1][1])
            last = word
        self.start = close(0)

    def common(self, one: int, other: int, but: str = "") -> Iterator[str]:
        """What is accepted from both states and doesn't begin with the letter ``but``."""
        waiting = [(one, other, "")]
        while waiting:
            one, other, read = waiting.pop()
            if self.final[one] and self.final[other]:
                yield read
            arcs = self.arcs[other]
            for letter, state in self.arcs[one].items():
                if letter in arcs and (read or letter != but):
                    waiting.append((state, arcs[letter], read + letter))

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words that are one edit apart, each once."""
        edits, leads = [], []
        for state, arcs in enumerate(self.arcs):  # a state comes after all that it leads to
            here = []
            letters = list(arcs)
            for i, a in enumerate(letters):
                here += [(a + rest, rest) for rest in self.common(arcs[a], state, a)]
                for b in letters[i + 1 :]:
                    here += [(a + rest, b + rest) for rest in self.common(arcs[a], arcs[b])]
            edits.append(here)
            leads.append(bool(here) or any(leads[s] for s in arcs.values()))
        waiting = [(self.start, "")] if leads[self.start] else []
        while waiting:
            state, read = waiting.pop()
            for a, b in edits[state]:
                yield read + a, read + b
            waiting += [(s, read + letter) for letter, s in self.arcs[state].items() if leads[s]]


def _pairs_by_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of all near pairs that share an initial state; rows come sorted by state and word."""

    def pairs(counts: dict[str, int]) -> Iterator[pa.RecordBatch]:
        found = list(Acceptor(list(counts)).near_pairs()) if len(counts) > 1 else []
        for i in range(0, len(found), 10_000):
            some = found[i : i + 10_000]
            both = some + [(b, a) for a, b in some]
            columns = [[a for a, _ in both], [b for _, b in both], [counts[b] for _, b in both]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["read", "near", "near_n"])

    at, counts = None, {}
    for batch in batches:
        for state, read, n in zip(*(column.to_pylist() for column in batch.columns)):
            if state != at:
                yield from pairs(counts)
                at, counts = state, {}
            counts[read] = n
    yield from pairs(counts)


def _edits_at(words: DataFrame, place: int) -> DataFrame:
    """Near pairs that are equal up to ``place`` letters and differ there."""
    letter, after = F.substring("read", place + 1, 1), F.expr(f"substring(read, {place + 2})")
    cut = words.select("*", letter.alias("letter"), F.concat(F.left("read", F.lit(place)), after).alias("rest"))
    whole = words.select("*", F.lit("").alias("letter"), F.col("read").alias("rest"))
    near = cut.union(whole).select("rest", F.col("letter").alias("near_letter"), F.col("read").alias("near"), F.col("n").alias("near_n"))
    both = cut.union(whole).join(near, "rest").where("letter <> near_letter")
    # A letter that is there twice in a row makes the same pair when it is deleted further on.
    later = F.concat("letter", "near_letter") == F.substring("rest", place + 1, 1)
    one_is_whole = (F.col("letter") == "") | (F.col("near_letter") == "")
    return both.where(~(one_is_whole & later)).select("read", "near", "near_n")


def _pairs_from_start(words: DataFrame, state_words: int) -> DataFrame:
    """``read``, ``near`` and ``near_n`` for the near words among ``read`` (with ``n``) that begin alike."""
    found, place = None, FIRST
    while True:
        keyed = words.select(F.left("read", F.lit(place)).alias("state"), "read", "n")
        large = saved(keyed.groupBy("state").count().where(F.col("count") > state_words).select("state"))
        some_large = not large.isEmpty()
        small = join_sized(keyed, large, "state", "left_anti") if some_large else keyed
        pairs = small.repartition("state").sortWithinPartitions("state", "read").mapInArrow(
            _pairs_by_state, "read string, near string, near_n long"
        )
        found = pairs if found is None else found.union(pairs)
        if not some_large:
            return found
        words = saved(join_sized(keyed, large, "state", "left_semi").select("read", "n"))
        found, place = found.union(_edits_at(words, place)), place + 1


def near_words(counts: DataFrame, state_words: int = STATE_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n``: the near words of each word in both directions.

    ``counts`` has distinct words of at least SHORTEST letters with their ``n``.
    """
    forwards = _pairs_from_start(counts.select(F.col("word").alias("read"), "n"), state_words)
    backwards = _pairs_from_start(counts.select(F.reverse("word").alias("read"), "n"), state_words)
    turned = backwards.select(F.reverse("read").alias("word"), F.reverse("near").alias("near"), "near_n")
    start = lambda c: F.left(c, F.lit(FIRST))
    return forwards.withColumnRenamed("read", "word").union(turned.where(start("word") != start("near")))


def letter_runs(text: Column, letters: str, shortest: int = SHORTEST) -> Column:
    """The runs of ``letters`` (a regular expression's character range) that are long enough, with A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"[{letters}]{{{shortest},}}+"), F.lit(0))


def count_words(words: DataFrame, least: int = 2, shortest: int = SHORTEST) -> DataFrame:
    """``word`` and ``n`` for words of at least ``shortest`` letters that occur ``least`` times or more."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def spelling_variants(counts: DataFrame, rarer: int = RARER, state_words: int = STATE_WORDS) -> DataFrame:
    """Each word with the form it is a variant of and the root that forms lead to.

    A word's ``form`` is its near word that occurs most often (of several, the first in
    code-point order), if it does so at least ``rarer`` times as often; else it is null.
    ``root`` is the word itself if it has no form. ``n_near`` counts near words. An empty
    table gives an empty result.
    """
    counts = saved(counts.select("word", F.col("n").cast("long").alias("n")))
    best = near_words(counts, state_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    often = -F.col("best.minus_n") >= rarer * F.col("n")
    words = saved(
        counts.join(best, "word", "left").select(
            "word",
            F.when(often, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    # Each step at least multiplies n by ``rarer``, so ways are short, and a round doubles what is followed.
    roots = saved(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = saved(join_sized(roots, further, "root", "left"))
        roots = followed.select("word", F.coalesce("further", "root").alias("root"))
        if followed.where("further is not null").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
