"""Whitened vectors against the eigenvectors of the whole covariance matrix, on small made-up tables."""

import numpy as np
import pytest

from testtrail.llm import whitening


def plain(rows, k):
    n, d = rows.shape
    centred = rows - rows.sum(axis=0) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    return values[::-1][:k], centred @ vectors[:, ::-1][:, :k], centred


@pytest.mark.parametrize("spectrum", [[9, 8, 7, 6, 5, 4, 3, 2, 1, 1], [5, 5, 5, 1, 1, 0, 0, 0], list(np.linspace(1, 0.9, 120)), [3, 2, 1], [1e12, 1, 1e-3, 1e-6, *[1e-9] * 30]])
def test_eigenvectors_to_double_precision(spectrum):
    d = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((d, d)))[0]
    matrix = turn * spectrum @ turn.T
    values, vectors = whitening.leading_eigenvectors(lambda x: matrix @ x, d, min(8, d))
    assert np.abs(values - np.sort(spectrum)[::-1][: len(values)]).max() <= 1e-13 * max(spectrum)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() <= 1e-13 * max(spectrum)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    rows = np.floor(rng.standard_normal((500, 12)) * np.linspace(300, 50, 12)).astype(int) + 100_000
    rows[7] = rows[8]
    odd = [(None, rows[9].tolist(), "x"), (900, None, "x"), (901, [], "x"), (902, [None, *rows[0][1:].tolist()], "x"), (903, [1, 2], "x")]
    table = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)] + odd, "vec_id long, vector array<long>, component string").repartition(5)
    found = whitening.whitened_rows(table, "vec_id", k=8).collect()
    used = np.vstack([rows, rows[9]])
    values, along, centred = plain(used, 8)
    assert len(found) == 501 * 8 and {r.n for r in found} == {501} and found[0].identity_error < 1e-9
    got = np.full((501, 8), np.nan)
    for r in found:
        at = 500 if r.vec_id is None else r.vec_id
        got[at, r.component - 1] = r.whitened
        assert r.deviation == sum((501 * int(x) - int(s)) ** 2 for x, s in zip(used[at], used.sum(axis=0)))
        assert r.explained == pytest.approx(values[r.component - 1] / np.square(centred).sum() * 501, rel=1e-9)
    want = along / np.sqrt(values)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0, float(i % 2)]) for i in range(10)] + [(10, [1.0, float("nan"), 0.0])], "id long, vector array<double>")
    found = whitening.whitened_rows(table, "id").collect()
    assert len(found) == 30 and all((r.whitened is None) == (r.component > 1) for r in found)
    assert {abs(round(r.whitened, 9)) for r in found if r.component == 1} == {1.0}
    same = whitening.whitened_rows(spark.createDataFrame([(1, [5, 5])], "id long, vector array<long>"), "id").collect()
    assert [(r.whitened, r.deviation, r.explained) for r in same] == [(None, 0, None)] * 2
    assert whitening.whitened_rows(table.limit(0), "id").count() == 0
