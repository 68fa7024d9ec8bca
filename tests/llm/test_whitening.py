"""Whitening against a plain eigendecomposition. All vectors are made up for the tests."""

import numpy as np

from tidewater.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 7, "x") for i, v in enumerate(vectors)], SCHEMA)


def test_components_are_those_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(400, 12)) * np.geomspace(1, 1e-2, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]).astype(np.float32)
    odd = [None, [], [None] * 12, [np.nan] * 12, [np.inf] * 12, [1.0, 2.0], [1e30] * 12]
    got = whitening.whiten(table(spark, [*data, data[0], *odd]), 5).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * np.vstack([data, data[:1]]).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert got.vec_id.tolist() == np.repeat(np.arange(n), 5).tolist() and (got.n == n).all()
    assert got.deviation.tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), 5).tolist()
    centred = (n * x - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = got.whitened.to_numpy().reshape(-1, 5)
    np.testing.assert_allclose(found, want * np.sign((found * want).sum(axis=0)), atol=1e-9)
    np.testing.assert_allclose(got.explained[:5], values[::-1][:5] / values.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-9


def test_directions_without_variance_have_no_rows(spark):
    rng = np.random.default_rng(4)
    flat = np.tile(rng.normal(size=(60, 3)), 2)  # every dimension comes twice
    got = whitening.whiten(table(spark, flat)).toPandas()
    assert set(got.component) == {1, 2, 3} and got.identity_error.max() < 1e-6
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whiten(table(spark, [])).count() == 0


def test_deviation_is_exact_or_null():
    x = np.array([[100_000, 100_003], [100_001, 99_990]])
    assert whitening.deviations(x, x.sum(axis=0), 2) == [1 + 169, 1 + 169]
    assert whitening.deviations(x, x.sum(axis=0), 10**9) == [None, None]
