"""Personal data against the plain patterns, and what the classifier adds. All data here is made up."""

from __future__ import annotations

import hashlib
import random
import re

from tests.llm.corpora import ODD, documents
from topicpulse.llm.personal_data import document_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def by_pattern(text: str | None) -> list[str]:
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match.group())
            valid = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in match.group().split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]()
            if valid:
                found.append((match.start(), order, f"{kind}:{match.start()}:{match.end()}"))
    return [span for *_, span in sorted(found)]


def test_patterns_hold_and_keys_are_found(spark, scratch):
    r = random.Random(1)
    secrets = {i: "".join(r.choices("0123456789abcdef", k=40)) for i in range(100, 160)}
    texts = [(i, f'é some words\ntoken = "{key}" and more') for i, key in secrets.items()]
    texts += [(i, f"an order of {r.randrange(10**15, 10**16)} pieces") for i in range(200, 260)]
    parts = ["a.b+c@mail.example.org", "10.0.0.300", "1.2.3.4.5", "4111 1111-1111 1111", "+1 (555) 010-9999", "+49", "x@y", "007"]
    texts += [(i, " ".join(r.choices(parts, k=12))) for i in range(300, 340)]
    texts.append((400, ", ".join(f"{i}@example.org 4111111111111111" for i in range(20_000))))
    documents(spark, texts + ODD).write.parquet(f"{scratch}/documents.parquet")
    rows = document_personal_data(spark, scratch).collect()
    by_id = dict(texts + ODD)
    assert len(rows) == len(texts) + len(ODD)
    for row in rows:
        base = by_pattern(by_id[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in base) for k in PATTERNS]
        if row.doc_id in secrets:
            start = by_id[row.doc_id].index(secrets[row.doc_id])
            assert f"secret:{start}:{start + 40}" in row.spans.split(",")
        elif row.doc_id is not None and 200 <= row.doc_id < 260:
            assert "secret" not in row.spans
