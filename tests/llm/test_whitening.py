import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.bidiagonal import right_vectors
from fleetpulse.llm.whitening import LARGEST, fixed_point, whiten

SCHEMA = "vec_id long, vector array<long>, row string"


def matrices():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    return {
        "square": rng.normal(size=(64, 64)),
        "graded": np.triu(rng.normal(size=(30, 30))) * 10.0 ** -np.arange(30),
        "equal values": np.diag([3.0] * 10 + [2.0] * 10 + [1.0] * 20) @ turn,
        "repeated columns": np.repeat(rng.normal(size=(16, 8)), 2, axis=1),
        "one row": np.outer(np.eye(6)[0], np.arange(1.0, 7)),
        "identity": np.eye(9),
        "zero": np.zeros((3, 3)),
        "single": np.array([[-2.0]]),
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_values_and_vectors(name):
    a = matrices()[name]
    values, vectors = right_vectors(a)
    want = np.linalg.svd(a, compute_uv=False)
    assert np.abs(values - want).max() <= 1e-14 * max(want[0], 1)
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-11
    assert np.abs(a.T @ (a @ vectors) - vectors * values**2).max() <= 1e-13 * max(want[0], 1) ** 2


def test_whitened_rows_match_the_covariance(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 64).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(-1, None, None), (-2, [1, 2], "short"), (-3, [], "empty")]
    found, model, error = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), "vector", 7)
    got = sorted(found.collect(), key=lambda r: r.row.vec_id)
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, ::-1][:, :7] / np.sqrt(variances[::-1][:7])
    assert [r.row.vec_id for r in got] == list(range(n))
    assert np.abs(np.abs([r.whitened for r in got]) - np.abs(want)).max() < 1e-9
    assert [r.deviation for r in got] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert model.n == n and abs(model.trace - variances.sum()) < 1e-9 * variances.sum()
    assert error < 1e-10


def test_tables_without_variance(spark):
    empty, model, _ = whiten(spark.createDataFrame([], SCHEMA), "vector")
    assert empty.collect() == [] and model is None
    same, model, _ = whiten(spark.createDataFrame([(1, [4, 5], "a"), (1, [4, 5], "a")], SCHEMA), "vector")
    assert [(r.deviation, r.whitened) for r in same.collect()] == [(0, []), (0, [])] and model is None
    line, model, _ = whiten(spark.createDataFrame([(i, [i, 2 * i, 7], "a") for i in range(9)], SCHEMA), "vector")
    assert {len(r.whitened) for r in line.collect()} == {1}


def test_distances_beyond_64_bits_are_null(spark):
    found, _, _ = whiten(spark.createDataFrame([(0, [0], "a"), (1, [1 << 31], "a"), (2, [0], "a")], SCHEMA), "vector")
    assert {r.deviation for r in found.collect()} == {None, 1 << 62}


def test_only_finite_vectors_become_whole_numbers(spark):
    rows = [([0.5, -0.01],), ([float("nan"), 1.0],), ([1.0, float("-inf")],), ([None, 1.0],), (None,), ([1e300, -1e300],)]
    got = spark.createDataFrame(rows, "v array<double>").select(fixed_point(F.col("v")).alias("x"))
    assert [r.x for r in got.collect()] == [[1_000_032, 999_999], None, None, None, None, [10**6 + LARGEST, 10**6 - LARGEST]]
