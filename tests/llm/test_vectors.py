"""Whitening and hard negatives against dense computations.  All vectors are made up for the tests."""

import numpy as np
import pytest

from tidings.llm import negatives, whitening

ODD = [None, [], [1.0, None, 3.0], [1.0, 2.0]]


def test_whitening_equals_a_dense_solution(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.standard_normal((400, 24)) * np.linspace(90, 20, 24)).astype(np.int64) + 1_000_000
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v and [a and int(a) for a in v]) for i, v in enumerate(ODD)] + [(None, x[3].tolist())]
    x = np.vstack([x, x[3]])
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>"), 6).toPandas()
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:6], axes[:, ::-1][:, :6]
    want = centred @ axes / np.sqrt(values)
    assert len(got) == 6 * len(x) and set(got.n) == {len(x)} and got.identity_error.max() < 1e-9
    table = got.dropna(subset=["vec_id"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((table * want[:-1]).sum(0))
    assert np.abs(table * signs - want[:-1]).max() < 1e-8
    assert np.allclose(got.groupby("component").explained.first(), values / np.trace(centred.T @ centred / len(x)))
    exact = [sum((len(x) * int(a) - int(b)) ** 2 for a, b in zip(v, x.sum(0), strict=True)) for v in x[:3]]
    assert [int(got[got.vec_id == i].deviation.iloc[0]) for i in range(3)] == exact


def test_only_directions_with_variance_are_components(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert whitening.whiten(frame([])).count() == whitening.whiten(frame([(1, [4, 5])] * 3)).count() == 0
    flat = whitening.whiten(frame([(i, [i, 2 * i, 7]) for i in range(5)])).toPandas()
    assert set(flat.component) == {1} and np.isclose(flat.explained[0], 1) and np.isclose((flat.whitened**2).mean(), 1)


def test_sums_too_large_for_a_long_are_null():
    assert whitening.deviations(np.array([[3, 0], [10**9, 1]]), np.array([1, 1]), 10**5) == [299999**2 + 1, None]


@pytest.mark.parametrize("block", [4096, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "ROWS", 100)
    rng = np.random.default_rng(3)
    centres = rng.integers(-40, 40, (5, 12))
    x = centres[rng.integers(5, size=500)] + rng.integers(-9, 9, (500, 12))
    x[20:30], x[40] = x[10], 0
    labels = rng.integers(4, size=500).tolist()
    labels[60] = None
    rows = [(i, labels[i], x[i].astype(float).tolist()) for i in range(500)] + [(500 + 10 * i, 1, v) for i, v in enumerate(ODD)] + [(None, 1, x[0].astype(float).tolist())]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>")
    got = sorted(map(tuple, negatives.mine(df, df["vec_id"] % 10 == 0).collect()))
    want = []
    for a in range(0, 500, 10):
        score = (x @ x[a]).tolist()
        order = sorted((i for i in range(500) if i != a and labels[i] is not None), key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a] and labels[a] is not None][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            want += [(a, p, r, i, score[p], score[i]) for r, i in enumerate(fits[:3], 1)]
    assert got == sorted(want) and len(want) > 300
    assert negatives.mine(df.limit(0), df["vec_id"] % 10 == 0).count() == 0


def test_bounds_save_scores_where_anchors_are_close():
    rng = np.random.default_rng(5)
    anchors = 1000 + rng.integers(-2, 3, (50, 8)).astype(float)
    rows = rng.integers(-1000, 1000, (2000, 8)).astype(float)
    tree = negatives.AnchorTree(np.arange(50), np.zeros(50), anchors)
    found = {}
    scored = tree.visit(rows, lambda i, low, high: high >= 3e6, lambda i, which, scores: found.update({i: set(which[scores >= 3e6])}))
    assert all(found[i] == set(np.flatnonzero(rows @ anchors[i] >= 3e6)) for i in found) and len(found) == 50
    assert scored < 0.2 * anchors.shape[0] * len(rows)
