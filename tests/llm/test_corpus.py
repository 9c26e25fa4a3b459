"""Operators on whole corpora against brute force and exact round trips."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import ODD, documents, prose
from topicpulse.llm import embeddings, links, packing, passages, sharding, simhash
from topicpulse.operators.groups import components


def roots(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_cycles(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(201, 200), (202, 201), (200, 202), (5, 5), (2, 1)]
    random.Random(1).shuffle(pairs)
    found = {r.id: r.component for r in components(spark.createDataFrame(pairs, "x long, y long")).collect()}
    expected = roots({n for p in pairs for n in p}, pairs)
    assert {n: found.get(n, n) for n in expected} == expected
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_golay_keys_meet_for_every_close_pair():
    r = np.random.default_rng(1)
    a = r.integers(0, 2**64, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << r.integers(0, 64, len(a), dtype=np.uint64)
    keys = [set(zip(*(x.tolist() for x in simhash.keys(v)))) for v in (a, b)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(a)))


def test_every_word_has_a_codeword_within_three_bits():
    nearby = simhash._nearby()
    assert (np.bitwise_count(nearby[:, 0]) <= 3).all() and (np.bitwise_count(nearby) <= 4).all()
    assert len(set(nearby[:, 0].tolist())) == 2048


@pytest.mark.parametrize("block_rows", [links.BLOCK_ROWS, 16])
def test_near_prints_connect_what_all_pairs_connect(spark, monkeypatch, block_rows):
    monkeypatch.setattr(links, "BLOCK_ROWS", block_rows)
    r = random.Random(2)
    prints = {r.getrandbits(64) for _ in range(100)}
    centre = r.getrandbits(64)  # one large group of near copies
    prints |= {centre ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 3))) for _ in range(150)}
    prints = sorted(prints)
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    found = simhash.near_prints(spark.createDataFrame(rows, "print long, id long")).collect()
    assert roots(range(len(prints)), found) == roots(range(len(prints)), pairs)


def test_one_document_of_each_near_duplicate_group_stays(spark):
    text = prose(1, 400)
    texts = [(20, text), (21, text), (22, text.replace(text.split()[50], "changed", 1)), (23, prose(2, 400))]
    docs = documents(spark, texts + ODD)
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[21] == 20 and groups[23] == 23
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values()) | {None}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_passages_stay_once(spark):
    long_line = " ".join(prose(50, 60).split())
    several = prose(51, 80)
    texts = [(10 + i, "\n".join([prose(i, 30), (long_line, several)[i % 2], prose(100 + i, 20)])) for i in range(8)]
    docs = documents(spark, texts + ODD)
    rows = {r.row.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    texts = dict(texts + ODD)
    assert sum(long_line in (r.text or "") for r in rows.values()) == 1 and long_line in rows[10].text
    for i in (13, 15, 17):
        assert len(rows[i].text.split()) <= 50 + 20
        assert prose(i - 10, 30) in rows[i].text and prose(90 + i, 20) in rows[i].text
    for i in (1, 2, 3, 4, 5, 10, 11):
        assert rows[i].text == texts[i] and not rows[i].removed
    cleaned = passages.cleaned_documents(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert all(r.text is None or r.n_chars == len(r.text) for r in cleaned.collect())
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_passages_of_short_lines_go_whole(spark):
    cut = lambda seed, *sizes: "\n".join(" ".join(prose(seed + i, n).split()) for i, n in enumerate(sizes))
    passages_of = [cut(1000, 35, 29), cut(1100, *[5, 6] * 20), cut(1200, 30, 30, 5), cut(1300, 5, 30, 30), cut(1400, 24, 4, 24)]
    passages_of += [cut(1500, 10, 10, 10) + "\n\n" + cut(1600, 10, 10, 10)]
    short = cut(1700, 24, 25)  # one word less than a passage
    around = lambda i, text: "\n".join([cut(2000 + 10 * i, 7, 3), text, cut(2005 + 10 * i, 4, 9)])
    texts = [(10 + i, around(i, p)) for i, p in enumerate([*passages_of, short] * 2)]
    refrain = cut(1800, 10)
    texts += [(50, "\n".join([refrain] * 30))]
    left = {r.row.doc_id: r.text for r in passages.remove_repeated_passages(documents(spark, texts)).collect()}
    n = len(passages_of) + 1
    assert all(left[i] == text for i, text in texts[:n])
    assert [left[10 + i] for i in range(n, 2 * n - 1)] == [around(i, "").replace("\n\n", "\n") for i in range(n, 2 * n - 1)]
    assert left[10 + 2 * n - 1] == texts[2 * n - 1][1]
    assert left[50] == "\n".join([refrain] * 5)


def test_permutations_are_bijections_with_inverses():
    for n in (1, 2, 3, 17, 1000, 4097):
        p = sharding.Permutation(n, key=5)
        moved = p.forward(np.arange(n))
        assert sorted(moved) == list(range(n)) and (p.inverse(moved) == np.arange(n)).all()
    assert (sharding.Permutation(1000, key=5).forward(np.arange(1000)) != sharding.Permutation(1000, key=6).forward(np.arange(1000))).any()


def test_shards_are_even_gapless_and_computable(spark):
    docs = documents(spark, [(i, "t") for i in range(100, 0, -1)] + [(None, "n"), (7, "t")]).select("doc_id", "text")
    rows = sharding.assign_shards(docs, ["doc_id", "text"], shards=4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(v == list(range(len(v))) for v in slots.values())
    order = sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    places = sharding.Permutation(102).forward(np.arange(102))
    assert [(r.shard, r.slot) for r in order if r.doc_id not in (7,)] == [(p % 4, p // 4) for r, p in zip(order, places) if r.doc_id not in (7,)]
    assert sharding.assign_shards(docs.limit(0), ["doc_id"]).count() == 0


def test_packed_tokens_round_trip(spark):
    tokenizers = pytest.importorskip("tokenizers")
    texts = [(10 + i, prose(i, 37 * i + 1)) for i in range(40)] + [(60, "é<|endoftext|> \U0001f600  \n\n x" + " " * 5000)] + ODD[:5]
    docs = documents(spark, texts)
    packed = packing.pack(packing.token_pieces(docs, ["doc_id"]), ["doc_id", "piece"], len(texts))
    rows = packed.collect()
    tokenizer = tokenizers.Tokenizer.from_file(packing.vocabulary_file().replace(".tiktoken", ".json"))
    joined = {r.sequence_id: np.frombuffer(bytes(r.ids), "<u4") for r in packing.sequences(packed).collect()}
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [i for r in own for i in joined[r.sequence_id][r.offset : r.offset + r.length]] == ids
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == 1024 for r in own[1:])
    total = sum(r.length for r in rows)
    assert max(map(len, joined.values())) <= 1024 and len(joined) <= 1.05 * total / 1024 + 2


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 101, 3000)
    bins, offsets = packing.best_fit(lengths, (100, 3, 6000 + 4000), (1.0, 0.5, 0.5))
    for b in range(bins.max() + 1):
        some = lengths[bins == b]
        assert some.sum() <= 100 and len(some) <= 3 and np.square(some).sum() <= 10_000
        assert sorted(offsets[bins == b]) == [0, *np.cumsum(some[np.argsort(offsets[bins == b])])[:-1]]


@pytest.mark.parametrize("block_rows", [links.BLOCK_ROWS, 32])
def test_embedding_links_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(links, "BLOCK_ROWS", block_rows)
    r = np.random.default_rng(4)
    base = r.normal(size=(300, 16))
    near = base[:60] + r.normal(size=(60, 16)) * 0.12
    crowd = base[100] + r.normal(size=(80, 16)) * 0.1
    vectors = np.concatenate([base, near, crowd, base[:5], base[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = {x.vec_id: x for x in found.collect()}
    unit = embeddings.unit(vectors)
    pairs = [(int(i), int(j)) for i, j in np.argwhere(np.triu(unit @ unit.T >= 0.95, 1))]
    counts = Counter(i for p in pairs for i in p)
    assert all(got[i].n_links <= counts[i] for i in range(len(vectors)))
    assert sum(got[i].n_links for i in range(len(vectors))) >= 0.97 * sum(counts.values())
    exact = roots(range(len(vectors)), pairs)
    assert np.mean([got[i].component_id == exact[i] for i in range(len(vectors))]) > 0.97
    assert [(got[1000 + i].n_links, got[1000 + i].kept) for i in range(8)] == [(0, True)] * 6 + [(1, True), (1, False)]


@pytest.mark.parametrize("shared", [0.0, 0.5])
def test_few_pairs_are_compared_though_vectors_share_a_direction(shared):
    r = np.random.default_rng(4)
    own = embeddings.unit(r.normal(size=(20_000, 64)))
    vectors = embeddings.unit(np.sqrt(1 - shared) * own + np.sqrt(shared) * np.eye(64)[0])
    projections = embeddings.Projections(vectors, 100_000, 0.95, 0.995)
    cells = projections.cells(vectors).T
    compared = sum(((np.unique(c, return_counts=True)[1] / len(c)) ** 2).sum() for c in cells)
    assert compared < 0.05

    near = embeddings.unit(vectors[:2000] + 0.3 * embeddings.unit(r.normal(size=(2000, 64))))
    close = (near * vectors[:2000]).sum(axis=1) >= 0.95
    met = (projections.cells(near) == projections.cells(vectors[:2000])).any(axis=1)
    assert close.sum() > 500 and met[close].mean() > 0.99
