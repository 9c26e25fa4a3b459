"""Find personal data by weak supervision: labelers vote, a classifier decides.

Patterns propose spans. Four labelers vote for, against or not at all on each: its
exact form, a gazetteer of well-known and reserved values, the words before it, and
the mix of its characters. No span is labelled by hand. Expectation-maximisation
estimates from the votes alone how reliable each labeler is for each kind of data and how
likely each span is real, and a logistic classifier is trained on these probabilities.
It sees the kind of span, all votes and the length. A labeler is taken to be right more
often than not, and one that doesn't vote says nothing.

Estimation needs only how often each combination occurs, which is counted over all
spans; there are at most a few thousand combinations, whatever the corpus. Spans of
the strict patterns are always kept; the classifier decides on the loose ones.
Only built-in column functions run on texts and spans.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.llm.frames import read
from topicpulse.workspace import saved

#: In the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "secret"]

#: The strict patterns. Possessive quantifiers and the look-behinds change no match;
#: they keep long runs of letters or digits from being tried at every start.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser proposals, as (kind, pattern).
LOOSE = {
    "local phone": ("phone", r"(?<![0-9+(. -])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "spelled email": ("email", r"(?i)\b[a-z0-9._-]{1,64}[ ]?[\[(](?:at)[\])][ ]?[a-z0-9-]{1,64}[ ]?(?:\.|[\[(]dot[\])])[ ]?[a-z]{2,12}\b"),
    "key": ("secret", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"),
}
#: What has to be in a text for a pattern to match at all.
NEEDS = {"email": "@", "ip": ".", "phone": "+", "spelled email": "("}

_FORM = {
    "email": r"^[^@]{1,64}@[^@]{1,190}\.[A-Za-z]{2,24}$",
    "ip": r"^(?!0)[0-9.]+$",
    "card": r"^[3-6]",
    "phone": r"^[+(]?[0-9]{1,3}[) ]",
    "secret": r"^(?=.*[A-Za-z])(?:(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})|[A-Z0-9]{20}|[a-z]{2,4}_[A-Za-z0-9]{16,})$",
}
_KNOWN = {
    "email": (r"@(?:gmail|yahoo|hotmail|outlook|icloud|mail)[0-9.]", r"(?:^|[.@])(?:noreply|no-reply|localhost|invalid)\b"),
    "ip": (r"^(?:[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.", r"^(?:0|10|127|255|192\.168|169\.254)\."),
    "card": (r"^(?:4|5[1-5]|3[47]|6011|65)", r"^(?:0|1|9)"),
    "phone": (r"^\+(?:1|33|34|44|49|52)\b", r"^\+?0{3}"),
    "secret": (r"^(?:AKIA|ASIA|ghp_|gho_|sk_|xox)", r"(?:^|[-_])[a-z]{4,}[-_][a-z]{4,}"),
}
_CUES = {
    "email": r"(?i)(?:mail|contact|write|reach)[^.]{0,12}$",
    "ip": r"(?i)(?:\bip|host|address|server|from)[^.]{0,12}$",
    "card": r"(?i)(?:card|visa|credit|payment)[^.]{0,12}$",
    "phone": r"(?i)(?:phone|call|tel|mobile|fax|cell)[^.]{0,12}$",
    "secret": r"(?i)(?:password|passwd|token|secret|key|auth)[\"' ]{0,2}[:=]?[\"' ]{0,3}$",
}
_NOT_CUES = r"(?i)(?:version|isbn|page|section|chapter|order|invoice|commit)[^.]{0,8}$"
_BEFORE = 24
_LENGTHS = (8, 12, 16, 20, 32)
_SUM_BLOCK = 256
#: A labeler's votes before any is counted: this many, and the share of right ones.
_PRIOR_VOTES, _PRIOR_RIGHT = 10, 0.8


def _count(text: Column, kept: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{kept}]", ""))


def _valid(kind: str, match: Column) -> Column:
    """The checks that a strict match has to pass."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        small = lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(match, r"\."), lambda p: small(F.ltrim(p, F.lit("0"))))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _votes(kind: str, match: Column, before: Column) -> list[Column]:
    """The labelers' votes: 2 for, 0 against, 1 for neither."""
    known, reserved = _KNOWN[kind]
    letters, digits = _count(match, "A-Za-z"), _count(match, "0-9")
    mixed = (letters >= 4) & (digits >= 4) if kind == "secret" else letters >= 4 if kind == "email" else digits >= 5
    return [
        F.when(match.rlike(_FORM[kind]), 2).otherwise(0),
        F.when(match.rlike(reserved), 0).when(match.rlike(known), 2).otherwise(1),
        F.when(before.rlike(_CUES[kind]), 2).when(before.rlike(_NOT_CUES), 0).otherwise(1),
        F.when(mixed, 2).otherwise(0),
    ]


def _running_sums(numbers: str) -> Column:
    """The sums up to each of the ``numbers`` in an array, block by block so that long arrays take little time."""
    total = lambda some: F.aggregate(some, F.lit(0), lambda a, b: a + b)
    last = F.floor((F.size(numbers) - 1) / _SUM_BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(numbers, b * _SUM_BLOCK + 1, F.lit(_SUM_BLOCK)))

    def within(block: Column) -> Column:
        return F.transform(block, lambda _, i: total(F.slice(block, F.lit(1), i + 1)))

    def add(done: Column, block: Column) -> Column:
        sums = F.transform(block, lambda s: s + done["total"])
        return F.struct((done["total"] + F.element_at(block, -1)).alias("total"), F.concat(done["sums"], F.array(sums)).alias("sums"))

    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<array<int>>").alias("sums"))
    return F.flatten(F.aggregate(F.transform(blocks, within), start, add)["sums"])


def _located(docs: DataFrame, name: str, kind: str, pattern: str, strict: bool) -> DataFrame:
    """Add the column ``name``: the spans of one pattern with their votes.

    A match starts where the parts between matches and the matches before it end.
    """
    may = F.col("text").contains(NEEDS[name]) if name in NEEDS else F.col("text").isNotNull()
    cut = docs.withColumn("_hits", F.when(may, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    cut = cut.withColumn("_parts", F.when(F.size("_hits") > 0, F.split("text", pattern, -1)))
    moves = F.transform("_hits", lambda h, i: F.length(F.get("_parts", i)) + F.when(i > 0, F.length(F.get("_hits", i - 1))).otherwise(0))
    cut = cut.withColumn("_moves", F.when(F.size("_hits") > 0, moves))
    cut = cut.withColumn("_starts", F.when(F.size("_moves") > 0, _running_sums("_moves")))

    def span(hit: Column, i: Column) -> Column:
        start = F.get("_starts", i)
        votes = _votes(kind, hit, F.right(F.get("_parts", i), F.lit(_BEFORE)))
        length = sum(F.when(F.length(hit) >= n, 1).otherwise(0) for n in _LENGTHS)
        fields = {"start": start, "kind": F.lit(KINDS.index(kind)), "end": start + F.length(hit), "strict": F.lit(strict)}
        return F.when(
            _valid(kind, hit) if strict else F.lit(True),
            F.struct(*[v.alias(k) for k, v in fields.items()], F.array(*votes, length).alias("seen")),
        )

    spans = F.array_compact(F.transform("_hits", span))
    return cut.withColumn(name, F.when(F.size("_starts") > 0, spans)).drop("_hits", "_parts", "_moves", "_starts")


def _taken(spans: str, span: Column) -> Column:
    """Whether one of the ``spans`` overlaps ``span``, unless it is a smaller one inside.

    They are in order and apart, so a binary search finds the last one before the end.
    """
    begins_before = lambda n: F.get(spans, n - 1)["start"] < span["end"]
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(30))])
    n_before = F.aggregate(steps, F.lit(0), lambda n, step: F.when(begins_before(n + step), n + step).otherwise(n))

    def covers(last: Column) -> Column:
        inside = (last["start"] >= span["start"]) & (last["end"] <= span["end"])
        smaller = last["end"] - last["start"] < span["end"] - span["start"]
        return (last["end"] > span["start"]) & ~(inside & smaller)

    last = F.transform(F.array(n_before), lambda n: F.get(spans, n - 1))
    return F.coalesce(F.exists(last, covers), F.lit(False))


def proposed_spans(docs: DataFrame) -> DataFrame:
    """``row`` (``doc_id``) and ``spans``: all proposals in order, loose ones only where no strict one covers them."""
    found = docs.select(F.struct("doc_id").alias("row"), "text")
    for kind, pattern in STRICT.items():
        found = _located(found, kind, kind, pattern, True)
    for name, (kind, pattern) in LOOSE.items():
        found = _located(found, name, kind, pattern, False)
    none = F.array().cast("array<struct<start:int,kind:int,end:int,strict:boolean,seen:array<int>>>")
    join = lambda names: F.concat(*[F.coalesce(F.col(f"`{n}`"), none) for n in names])
    both = found.select("row", *STRICT, join(STRICT).alias("sure"), join(LOOSE).alias("loose"))
    free = F.filter("loose", lambda span: ~reduce(or_, [_taken(kind, span) for kind in STRICT]))
    return both.select("row", F.array_sort(F.concat("sure", F.when(F.size("sure") > 0, free).otherwise(F.col("loose")))).alias("spans"))


def estimate_truth(votes: np.ndarray, kinds: np.ndarray, weights: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each combination of votes is real, by expectation-maximisation for each kind.

    A labeler is right with the same chance on real and on false spans, and labelers err
    independently. ``votes`` are 2 for, 0 against and 1 for neither.
    """
    real = np.empty(len(votes))
    for kind in np.unique(kinds):
        of = kinds == kind
        signs, n = votes[of] - 1, weights[of]
        right, share = np.full(votes.shape[1], _PRIOR_RIGHT), 0.5
        for _ in range(rounds):
            log_odds = np.log(share / (1 - share)) + signs @ np.log(right / (1 - right))
            chance = 1 / (1 + np.exp(-log_odds))
            agreed = np.where(signs > 0, chance[:, None], 1 - chance[:, None]) * (signs != 0)
            right = (n @ agreed + _PRIOR_VOTES * _PRIOR_RIGHT) / (n @ (signs != 0) + _PRIOR_VOTES)
            right = np.clip(right, 0.55, 0.98)
            share = np.clip((n @ chance + 1) / (n.sum() + 2), 0.02, 0.98)
        real[of] = chance
    return real


def train_classifier(features: np.ndarray, truth: np.ndarray, weights: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression on probabilities, by Newton steps with a small ridge."""
    beta = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (weights * (truth - p)) - beta
        curve = (features * (weights * p * (1 - p))[:, None]).T @ features + np.eye(len(beta))
        beta += np.linalg.solve(curve, slope)
    return beta


def _features(rows: np.ndarray) -> np.ndarray:
    """The kind and the length, one column for each value, and between them the votes, -1 to 1."""
    return np.concatenate([np.eye(len(KINDS))[rows[:, 0]], rows[:, 1:5] - 1, np.eye(len(_LENGTHS) + 1)[rows[:, 5]]], axis=1)


def accepted(spans: DataFrame) -> Callable[[Column], Column]:
    """A condition on a span, trained on all ``spans``, that tells real ones."""
    each = spans.select(F.explode("spans").alias("s")).select("s.kind", *[F.get("s.seen", F.lit(i)).alias(f"v{i}") for i in range(5)])
    counted = each.groupBy(each.columns).count().collect()  # bounded by the number of combinations
    beta = np.zeros(len(KINDS) + 4 + len(_LENGTHS) + 1)
    if counted:
        rows = np.array(sorted(map(tuple, counted)))
        truth = estimate_truth(rows[:, 1:5], rows[:, 0], rows[:, 6].astype(float))
        beta = train_classifier(_features(rows[:, :6]), truth, rows[:, 6].astype(float))
    of_kind, of_votes, of_length = np.split(beta, [len(KINDS), len(KINDS) + 4])
    tables = [F.lit(part.tolist()) for part in (of_kind, *[np.array([-w, 0, w]) for w in of_votes], of_length)]

    def test(span: Column) -> Column:
        return F.get(tables[0], span["kind"]) + sum(F.get(t, F.get(span["seen"], F.lit(i))) for i, t in enumerate(tables[1:])) > 0

    return test


def personal_spans(docs: DataFrame) -> DataFrame:
    """``row`` (``doc_id``) and ``spans``: ``start``, ``kind``, ``end`` and ``strict`` of each.

    Places are in characters from 0, the end exclusive, in the order of the text.
    ``kind`` is a place in KINDS. Null and empty texts have no spans, and neither
    has an empty table. Repeated rows each have their own.
    """
    proposed = saved(proposed_spans(docs))
    test = accepted(proposed)
    return proposed.select("row", F.filter("spans", lambda s: s["strict"] | test(s)).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = personal_spans(read(spark, tables_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    strict = F.filter("spans", lambda s: s["strict"])
    count = lambda i: F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == i))).cast("long")
    return found.select(
        "row.doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])],
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
