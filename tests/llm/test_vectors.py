"""Whitening against a full decomposition, and exact search against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from topicpulse.llm import nearest, whitening

SCHEMA = "vec_id long, embedding array<float>, row string, x int, id int, v string, i int"


def embeddings(spark, folder: str, rows: list[tuple]) -> str:
    """Write ``vec_id, embedding`` rows with columns whose names the operators use inside."""
    spark.createDataFrame([(*r, "r", 1, 2, "v", 3) for r in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return folder


#: No vector, no numbers, a missing and two non-finite ones.
ODD = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (950, [math.nan] * 6), (904, [math.inf] * 6)]


def test_whitening_matches_a_full_decomposition(spark, scratch):
    r = np.random.default_rng(1)
    vectors = (r.normal(size=(60, 6)) * [5, 4, 3, 2, 1, 0.5] / 9).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:5]])  # repeated rows count
    rows = [(i % 60, v.tolist()) for i, v in enumerate(vectors)]
    got = whitening.whitened_embeddings(spark, embeddings(spark, scratch, rows + ODD)).toPandas()
    x = np.floor(1024 * vectors.astype(float)) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 65 * 6 and (got.n == 65).all() and (got.identity_error < 1e-9).all()
    for component, (value, axis) in enumerate(zip(values[::-1], axes.T[::-1]), start=1):
        mine = got[got.component == component].sort_values("vec_id")
        places = np.array([((x[i] - x.mean(axis=0)) @ axis) / np.sqrt(value) for i in mine.vec_id])
        assert min(np.abs(mine.whitened - places).max(), np.abs(mine.whitened + places).max()) < 1e-9
        assert np.allclose(mine.explained, value / values.sum())
        assert mine.deviation.tolist() == [int(((65 * x[i] - x.sum(axis=0)) ** 2).sum()) for i in mine.vec_id]


def test_components_of_equal_variance_are_all_found():
    points = np.vstack([np.eye(40), -np.eye(40)]) * 10
    values, axes = whitening.bidiagonalised(lambda v: points.T @ (points @ v), 40, 8)
    assert np.allclose(values, np.sqrt(200)) and np.allclose(axes.T @ axes, np.eye(8))
    flat = np.random.default_rng(2).normal(size=(100, 3)) @ np.random.default_rng(3).normal(size=(3, 50))
    values, _ = whitening.bidiagonalised(lambda v: flat.T @ (flat @ v), 50, 8)
    assert np.allclose(values, np.linalg.svd(flat, compute_uv=False)[:8], atol=1e-5)


def test_without_rows_or_variance_there_is_nothing_to_whiten(spark, scratch):
    assert whitening.whitened_embeddings(spark, embeddings(spark, f"{scratch}/odd", ODD)).count() == 0
    same = embeddings(spark, f"{scratch}/same", [(i, [1.0, 2.0]) for i in range(5)])
    assert whitening.whitened_embeddings(spark, same).count() == 0
    assert nearest.nearest_embeddings(spark, f"{scratch}/odd").count() == 0


@pytest.mark.parametrize("blocks", [{}, {"QUERY_BLOCK": 2, "VECTOR_BLOCK": 40, "AT_ONCE": 7}])
def test_search_finds_what_all_pairs_show(spark, scratch, monkeypatch, blocks):
    for name, value in blocks.items():
        monkeypatch.setattr(nearest, name, value)
    r = np.random.default_rng(4)
    vectors = np.round(r.normal(size=(400, 6)) * 2) / 4  # few different values, so scores tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = nearest.nearest_embeddings(spark, embeddings(spark, scratch, rows + ODD + [(450, [1.0, 2.0])])).collect()
    x, expected = np.floor(256 * vectors).astype(int), []
    for query in range(0, 400, 50):
        best = sorted((-int(x[query] @ x[i]), i) for i in range(400) if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, start=1)]
    assert sorted(map(tuple, got)) == expected


def test_segment_statistics_bound_every_product():
    r = np.random.default_rng(5)
    a, b = r.normal(size=(50, 37)), r.normal(size=(50, 37)) + 1
    bounds = [nearest.segment_statistics(a, s) @ nearest.segment_statistics(b, s).T for s in (1, 4, 16)]
    assert all((bound >= a @ b.T - 1e-9).all() for bound in bounds)
