"""Operators on single texts against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import ODD, documents, prose
from topicpulse.llm import decontamination, languages, licenses, personal_data, quality


def split(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_spans(text, windows):
    tokens = split(text)
    hit = set()
    for w in windows:
        for i in range(len(tokens) - len(w) + 1):
            if tokens[i : i + len(w)] == w:
                hit |= set(range(i, i + len(w)))
    return hit


@pytest.mark.parametrize("part_words", [1_000_000, 12])
def test_benchmark_windows_match_a_full_search(spark, part_words):
    items = [(i, prose(100 + i, 25)) for i in range(5)] + [(7, "Short ITEM"), (8, None), (9, ""), (7, "Short ITEM"), (None, prose(99, 12))]
    texts = [(10 + i, prose(i, 40) + "\n" + " ".join(items[i][1].split()[3 : 3 + 9 + i % 2]) + " end") for i in range(5)]
    texts += ODD + [(30, "a short, item! short-item"), (31, items[0][1] + " " + items[0][1]), (32, items[9][1])]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_windows(docs, benchmark, part_words=part_words)
    got = sorted((str(r.row.doc_id), r.found.n_words, sum(b - a for a, b in r.found.spans), r.found["items"]) for r in found.collect())
    cut = {i: [w[k : k + 10] for k in range(max(1, len(w) - 9))] for i, t in items if (w := split(t))}
    expected = []
    for doc_id, text in texts:
        by_item = {i: brute_spans(text, windows) for i, windows in cut.items()}
        names = sorted(str(i) for i, hit in by_item.items() if hit and i is not None)
        expected.append((str(doc_id), len(split(text)), len(set().union(*by_item.values())), names))
    assert got == sorted(expected)
    clean = decontamination.without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not e[2] for e in expected)


def test_license_phrases_are_found_word_for_word(spark):
    phrases = {t.label: t.words for t in licenses.PHRASES}
    r = random.Random(5)
    pool = "gnu general public license apache mit cc by the of".split()
    texts = [(100 + i, " ".join(r.choices(pool, k=300))) for i in range(20)]
    texts += ODD + [(50, "x " * 63 + "GNU General\nPublic, License"), (51, "public general gnu license")]
    rows = licenses.license_notices(documents(spark, texts)).collect()
    got = sorted((str(r.row.doc_id), r.n_words, sorted((m.label, m.start) for m in r.matches if m.phrase)) for r in rows)
    expected = []
    for doc_id, text in texts:
        tokens = split(text)
        places = [(label, i) for label, p in phrases.items() for i in range(len(tokens)) if tokens[i : i + len(p)] == p]
        expected.append((str(doc_id), len(tokens), sorted(places)))
    assert got == sorted(expected)


def test_notices_need_most_of_their_words(spark):
    notice = "redistribution and use in source or binary forms with or without modification are allowed"
    rows = licenses.license_notices(documents(spark, [(1, notice), (2, "redistribution and use in source")])).collect()
    assert {r.row.doc_id: {m.label for m in r.matches} for r in rows} == {1: {"bsd"}, 2: set()}
    assert licenses.license_notices(documents(spark, [])).count() == 0


def test_similar_notices_are_told_apart(spark):
    names = {"gpl": "GNU General", "agpl": "GNU Affero General", "lgpl": "GNU Lesser General", "eclipse": "Eclipse", "mpl": "Mozilla"}
    text = "This program is available to you, subject to and under the terms of the {} Public License as published."
    texts = {label: text.format(name) for label, name in names.items()}
    texts["mit-notice"] = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files, to deal "
        "in it without restriction, including the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell it"
    )
    rows = licenses.license_notices(documents(spark, list(enumerate(texts.values())))).collect()
    assert {r.row.doc_id: {m.label for m in r.matches} for r in rows} == {i: {label} for i, label in enumerate(texts)}


STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
        "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def test_strict_personal_data_is_what_the_patterns_find(spark):
    # Made up for the test: no address, number or card here belongs to anyone.
    texts = [
        "write é😀 to ab.c@mail.example.org_x@y.com, a@b or @c.d",
        "ips 10.0.0.256 1.2.3.4.5.6.7.8 007.1.1.1 99999999999.1.1.1",
        "cards 4111 1111 1111 1111 and 4111-1111-1111-1112 5500005555555559 12 34",
        "call +1 (203) 555-0100 or +49 30 (..) 1234567 8901234 +12",
        "9" * 3000 + "." + "a" * 50_000,
    ]
    r = random.Random(3)
    texts += ["".join(r.choices("01234.- +@a(", k=400)) for _ in range(60)]
    rows = list(enumerate(texts, 10)) + ODD
    found = personal_data.personal_spans(documents(spark, rows)).collect()
    got = sorted((str(x.row.doc_id), [(s.start, s.kind, s.end) for s in x.spans if s.strict]) for x in found)
    expected = []
    for doc_id, text in rows:
        spans = [(m.start(), i, m.end()) for i, (k, p) in enumerate(STRICT.items()) for m in re.finditer(p, text or "") if valid(k, m[0])]
        expected.append((str(doc_id), sorted(spans)))
    assert got == sorted(expected)


def test_keys_of_any_length_are_proposed(spark):
    # Made up for the test: none of these is a real key or token.
    keys = ["ghp_" + "aB3x" * 32, "k" * 70 + "7" + "q" * 10, "eyJ" + "a1_-" * 20_000, "abcd1234" * 2]
    others = ["a" * 50_000, "abcd1234abcd123"]
    docs = documents(spark, [(i, f"the key {k}, here") for i, k in enumerate(keys + others)])
    found = {r.row.doc_id: [(s.start, s.end) for s in r.spans if personal_data.KINDS[s.kind] == "secret"] for r in personal_data.proposed_spans(docs).collect()}
    assert found == {i: [(8, 8 + len(k))] for i, k in enumerate(keys)} | {len(keys): [], len(keys) + 1: []}


def test_votes_alone_tell_reliable_labelers():
    r = np.random.default_rng(1)
    truth = r.random(4000) < 0.3
    right = r.random((4000, 4)) < np.array([0.95, 0.9, 0.85, 0.5])
    votes = np.where(right == truth[:, None], 2, 0)
    estimated = personal_data.estimate_truth(votes, np.zeros(4000, int), np.ones(4000))
    assert ((estimated > 0.5) == truth).mean() > 0.95


def test_languages_of_held_out_texts(spark):
    r = random.Random(1)
    make = lambda chars: " ".join("".join(r.choices(chars, k=r.randint(2, 6))) for _ in range(60))
    alphabets = {"aa": "abcde", "bb": "abcfg", "cc": "éèabh"}
    known = [(make(chars), lang) for lang, chars in alphabets.items() for _ in range(60)]
    fitted = languages.fit_languages(spark.createDataFrame([*known, (None, "aa"), ("abc", None), ("", "bb")], "text string, lang string"))
    tests = [(make(chars), lang) for lang, chars in alphabets.items() for _ in range(30)]
    assert sum(fitted.predict(t.encode())[0] == lang for t, lang in tests) >= 88
    assert [fitted.predict(t)[0] for t in (None, b"", b"12 . 3\n", "½² ①".encode())] == ["und"] * 4
    assert fitted.predict("Ω".encode())[0] in alphabets


def test_pairs_are_summed_in_linear_time():
    model = quality.FactorisationMachine(seed=3)
    model.table = np.random.default_rng(0).normal(0, 0.3, model.table.shape).astype(np.float32)
    rows = [quality.features(t, []) for t in (b"one two three two", b"", None, b"ABC!! ***")]
    flat, of, x = model._values(rows)
    for i, score in enumerate(model.score(rows)):
        ids, values = flat[of == i], x[of == i]
        raw = model.bias + (model.table[ids, 0] * values).sum()
        for a in range(len(ids)):
            for b in range(a):
                raw += model.table[ids[a], 1:] @ model.table[ids[b], 1:] * values[a] * values[b]
        assert score == pytest.approx(1 / (1 + np.exp(-raw)), abs=1e-4)


def test_quality_of_held_out_documents(spark):
    good = [(i, prose(i, 80)) for i in range(150)]
    bad = [(200 + i, " ".join(w + "$#"[i % 2] * 3 for w in prose(i, 80).split())) for i in range(150)]
    docs = documents(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in good + bad if i % 3] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels, ["n_chars", "lang"])
    scores = {r.row.doc_id: r.score for r in quality.score_quality(docs, model, ["n_chars", "lang"]).collect()}
    held = [(i, scores[i] >= 0.5) for i, _ in good + bad if i % 3 == 0 and i > 5]
    assert np.mean([accepted == (i < 200) for i, accepted in held]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert quality.good_documents(docs.limit(0), labels).count() == 0
    assert quality.good_documents(docs, labels.limit(0)).count() == docs.count()
