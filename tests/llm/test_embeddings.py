"""Whitened coordinates and near copies of made-up vectors, against plain matrix algebra."""

from __future__ import annotations

import math

import numpy as np
import pytest

from workledger.llm import embedding_join, whitening

SCHEMA = "vec_id long, embedding array<float>, node long, x array<long>"  # the last two clash with names used inside
NAN, INFINITE = float("nan"), float("inf")


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, [1]) for i, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, a large group of near copies, exact copies and odd rows (made up)."""
    rng = np.random.default_rng(0)
    loose, hot = rng.standard_normal((200, 16)), rng.standard_normal(16)
    x = np.vstack([loose, hot + 0.2 * rng.standard_normal((200, 16)), loose[:30] + 0.25 * rng.standard_normal((30, 16)), np.repeat(loose[:1], 40, 0)])
    odd = [None, [], [0.0] * 16, [0.0, -0.0], [1.0, None], [NAN] * 16, [1.0, INFINITE], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))] + [(1000 + i, v) for i, v in enumerate(odd)]
    return [*rows, (3, rows[3][1]), (None, rows[4][1])]


def proper(v: list | None) -> bool:
    return v is not None and all(c is not None and math.isfinite(c) for c in v)


def test_whitened_coordinates_have_unit_covariance(spark, vectors):
    found = whitening.whiten(frame(spark, vectors)).collect()
    used = [(i, [math.floor(c * 256) for c in v] + [0] * (16 - len(v))) for i, v in vectors if proper(v)]
    x, different = np.array([v for _, v in used]), np.unique([v for _, v in used], axis=0)
    n, total = len(different), different.sum(0)
    spread, directions = np.linalg.eigh(np.cov(different.T, bias=True))
    spread, directions = spread[::-1], directions[:, ::-1]
    assert len(found) == 4 * len(used) and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    for k in range(4):
        mine = sorted((r for r in found if r.component == k + 1), key=lambda r: (r.vec_id is None, r.vec_id or 0, r.deviation))
        rest = sorted(zip([i for i, _ in used], np.square(n * x - total).sum(1).tolist(), (x - total / n) @ directions[:, k] / spread[k] ** 0.5, strict=True),
                      key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        assert [(r.vec_id, r.deviation) for r in mine] == [r[:2] for r in rest]
        assert np.allclose(np.abs([r.whitened for r in mine]), np.abs([r[2] for r in rest]), atol=1e-9)
        assert abs(mine[0].explained - spread[k] / spread.sum()) < 1e-12


def test_vectors_without_spread_have_no_components(spark):
    assert whitening.whiten(frame(spark, [])).count() == 0
    assert whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 3.0])])).count() == 2  # one direction


def test_deviations_beyond_64_bits_are_null():
    assert whitening.deviations(np.array([[1 << 40], [3]]), 1, np.array([1])) == [None, 4]


@pytest.mark.parametrize("width, rank", [(1, 1), (2, 1), (40, 40), (40, 3)])
def test_components_equal_those_of_a_dense_solver(width, rank):
    rng = np.random.default_rng(width)
    x = rng.standard_normal((100, rank)) @ rng.standard_normal((rank, width))
    covariance = np.cov(x.T, bias=True).reshape(width, width)
    values, vectors = whitening.principal_components(covariance, 5)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:min(5, rank)])
    assert np.allclose(covariance @ vectors, vectors * values)


def test_equal_eigenvalues_are_all_found():
    assert np.allclose(whitening.principal_components(np.diag([5.0, 5, 5, 5, 5, 1]), 4)[0], 5)


@pytest.mark.parametrize("cell", [2048, 40])
def test_near_copies_link_from_the_cosine_on(spark, vectors, cell):
    found = embedding_join.near_copies(frame(spark, vectors), 0.9, cell).collect()
    width = max(len(v or []) for _, v in vectors)
    unit = np.zeros((len(vectors), 2 * width))  # vectors of other widths get dimensions of their own
    for row, (_, v) in zip(unit, vectors, strict=True):
        if proper(v) and any(v):
            at = 0 if len(v) == width else width
            row[at:at + len(v)] = np.array(v) / np.linalg.norm(v)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    while (least := np.minimum(group, np.where(linked, group, len(group)).min(1))).tolist() != group.tolist():
        group = least
    ids = [i for i, _ in vectors]
    first = {g: min((i for i, h in zip(ids, group, strict=True) if h == g and i is not None), default=None) for g in set(group.tolist())}
    expected = sorted((i is None, i or 0, int(n), first[g]) for i, n, g in zip(ids, linked.sum(1), group.tolist(), strict=True))
    got = sorted((r.vec_id is None, r.vec_id or 0, r.n_links, r.component_id) for r in found)
    if cell == 2048:  # one cell holds all vectors
        assert got == expected
    pairs = sum(e[2] for e in expected)
    assert 0.99 * pairs <= sum(g[2] for g in got) <= pairs


def test_no_vectors_give_no_copies(spark):
    assert embedding_join.near_copies(frame(spark, []), 0.9).count() == 0
