"""Whitening against numpy's own decompositions."""

import numpy as np
import pytest

from cardguard.llm.whitening import Whitening, bidiagonalise, deviations, principal_directions, singular_values, whitened_embeddings


def matrices():
    rng = np.random.default_rng(2)
    yield rng.normal(size=(1, 1))
    yield rng.normal(size=(2, 2))
    yield np.triu(rng.normal(size=(64, 64)))
    yield np.diag(10.0 ** -np.arange(12)) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    yield np.eye(7) * 3                                            # all values equal
    yield np.ones((6, 6))                                          # rank one
    yield np.zeros((4, 4))
    yield rng.normal(size=(9, 3)) @ rng.normal(size=(3, 9))        # rank three
    a = np.linalg.qr(rng.normal(size=(10, 10)))[0]
    yield a @ np.diag([5, 5, 5, 5 * (1 - 1e-13), 2, 2, 1, 1, 1, 0.1]) @ np.linalg.qr(rng.normal(size=(10, 10)))[0]


@pytest.mark.parametrize("matrix", list(matrices()), ids=lambda m: str(m.shape))
def test_decomposition(matrix):
    d, e, right = bidiagonalise(matrix)
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(right.T @ right, np.eye(len(right)), atol=1e-13)
    assert np.allclose(singular_values(d, e), expected, rtol=1e-12, atol=1e-13 * (expected[0] + 1e-300))
    values, vectors = principal_directions(matrix, 4)
    real = values > 1e-11 * expected[0]
    vectors = vectors[:, real]
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values[real] ** 2, atol=1e-11 * expected[0] ** 2)


def test_small_values_keep_their_digits():
    d, e = 10.0 ** -np.arange(0, 16, 3.0), 10.0 ** -np.arange(0, 15, 3.0) / 7
    squares = np.prod(d ** 2)
    assert np.isclose(np.prod(singular_values(d, e) ** 2), squares, rtol=1e-12)


def test_rows_of_a_table(spark, tmp_path):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1] + 1
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(base)] + [(1000 + i, base[0].tolist(), 1, "x") for i in range(200)]
    rows += [(2000 + i, [float(i), 2.0 * i, 1.0], 2, "y") for i in range(20)]      # two of its components have no variance
    rows += [(3000, None, 1, "z"), (3001, [None] * 6, 1, "z"), (3002, [float("nan")] * 6, 1, "z"), (3003, [], 1, "z")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string")
    table.repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).toPandas().set_index(["component", "vec_id"]).sort_index()
    x = np.floor(256 * base).astype(int)
    n, total = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 500 * 4 + 20 * 3 and found["identity_error"].nunique() == 1 and found["identity_error"].iat[0] < 1e-9
    for component in range(1, 5):
        part = found.loc[component].loc[:299]
        expected = (x - total / n) @ directions[:, -component] / np.sqrt(values[-component])
        assert np.allclose(np.abs(part["whitened"]), np.abs(expected), atol=1e-8)
        assert np.isclose(part["explained"].iat[0], values[-component] / values.sum(), rtol=1e-9)
        assert (part["deviation"] == ((n * x - total) ** 2).sum(1)).all() and (part["n"] == n).all()
        assert np.isclose(found.loc[component, 1007]["whitened"], part["whitened"].iat[0])
    short = found.loc[(slice(None), slice(2000, 2019)), :]
    assert short.loc[1]["whitened"].notna().all() and short.loc[[2, 3]]["whitened"].isna().all()
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whitened_embeddings(spark, f"{tmp_path}/none").count() == 0


def test_many_factors_are_folded(spark, monkeypatch):
    monkeypatch.setattr("cardguard.llm.whitening.FOLD", 3)
    rows = spark.range(0, 500, 1, 20).selectExpr("id", "array(id % 17, id % 23, id % 5) vector")
    fitted = Whitening(rows, 3)
    x = np.array([[i % 17, i % 23, i % 5] for i in range(500)])
    values = np.linalg.eigvalsh(np.cov(np.unique(x, axis=0).T, bias=True))[::-1]
    assert np.allclose(fitted.explained[3], values / values.sum()) and fitted.error < 1e-9


def test_deviations_beyond_64_bits():
    x = np.array([[2 ** 40, 0], [1, 0]])
    assert deviations(x, 2, x.sum(0)) == [None, None] and deviations(x[1:], 1, x[1].copy()) == [0]
