"""Whitening against numpy's covariance and plain whole-number sums."""

import numpy as np

from ledgerflow.llm.whitening import covariance_from_variances, fit_whitening, identity_error, on_grid, squared_pair_sums, whiten


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, grid string")


def test_components_equal_the_covariance_of_all_vectors(spark):
    made = np.random.default_rng(3).normal(size=(300, 5)) @ np.random.default_rng(4).normal(size=(5, 5))
    bad = [(1000, None, ""), (1001, [1.0, None, 0.0, 0.0, 0.0], ""), (1002, [float("nan")] * 5, ""), (1003, [float("inf")] * 5, ""),
           (1004, [1.0, 2.0], ""), (1005, [], "")]
    rows = [(i, v.tolist(), "") for i, v in enumerate(made)] + [(0, made[0].tolist(), ""), (None, made[1].tolist(), "")]
    grid = on_grid(table(spark, rows + bad).repartition(7))
    model = fit_whitening(grid, 3)
    whitened = whiten(grid, model)
    x = np.floor(np.array([v for _, v, _ in rows]) * 1024).astype(int) + 100_000
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert model.count == 302 and np.allclose(model.eigenvalues, values[:3], rtol=1e-10)
    assert np.allclose(model.explained, values[:3] / values.sum()) and identity_error(whitened, 3) < 1e-10
    got = {(r.id, tuple(np.round(r.whitened, 8)), int(r.deviation)) for r in whitened.collect()}
    expected = (x - x.mean(0)) @ (model.directions / np.sqrt(model.eigenvalues))
    sums = x.sum(0).tolist()
    exact = [sum((302 * a - s) ** 2 for a, s in zip(row, sums)) for row in x.tolist()]
    assert {(i, d) for i, _, d in got} == {(i, d) for (i, _, _), d in zip(rows, exact)}
    assert {w for _, w, _ in got} == {tuple(np.round(w, 8)) for w in expected}


def test_variances_of_sums_give_exact_covariances_of_any_size():
    x = np.array([[1, -2, 2 ** 40], [5, 0, -2 ** 40], [0, 7, 3]])
    got = covariance_from_variances(3, x.sum(0).tolist(), dict(enumerate(squared_pair_sums(x).tolist())))
    assert np.allclose(got, np.cov(x.T, bias=True), rtol=1e-14)


def test_tables_without_variation(spark):
    for rows in ([], [(1, None, "")], [(1, [2.0, 3.0], ""), (2, [2.0, 3.0], "")]):
        grid = on_grid(table(spark, rows))
        model = fit_whitening(grid)
        got = whiten(grid, model).collect()
        assert len(got) == model.count and all(r.whitened == [] and r.deviation == 0 for r in got)
        assert identity_error(whiten(grid, model), len(model.eigenvalues)) == 0
    wild = on_grid(table(spark, [(1, [1e300, 0.0], ""), (2, [-1e300, 1.0], "")]))
    assert np.allclose(np.abs([r.whitened for r in whiten(wild, fit_whitening(wild)).collect()]), 1)
