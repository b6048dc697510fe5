"""Whitening against a full eigendecomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np

from postclusters.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, id int, x string"


def test_eigenpairs_reach_double_precision():
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    for spectrum in (np.linspace(2, 1, 200), 1 / np.arange(1, 201), np.repeat([3.0, 2, 1, 0], 50), np.eye(200)[0]):
        matrix = turn * spectrum @ turn.T
        values, vectors = leading_eigenpairs(lambda x: matrix @ x, 200, 8)
        assert np.allclose(values, np.sort(spectrum)[::-1][:8], rtol=0, atol=1e-13)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13
        assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-13


def test_whitened_vectors_match_a_full_decomposition(spark):
    rng = np.random.default_rng(5)
    data = np.float32(rng.normal(size=(500, 12)) * np.linspace(2, 0.5, 12) / 10)
    rows = [(2**60 + i, v.tolist(), 1, "k") for i, v in enumerate(data)]
    rows += [rows[3], rows[3], (None, rows[4][1], 1, "k")]  # repeated rows and a null id count
    odd = [None, [], [float("nan")] * 12, [None] + [0.1] * 11, [float("-inf")] + [0.1] * 11, [0.1] * 11, [1e30] * 12]
    frame = spark.createDataFrame(rows + [(i, v, 1, "k") for i, v in enumerate(odd)], SCHEMA).repartition(4)
    table = whiten(frame).toArrow()
    found = table.to_pandas()

    x = np.floor(1024 * np.array([v for _, v, *_ in rows], dtype=float)).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / n) @ vectors[:, :-9:-1] / np.sqrt(values[:-9:-1])
    assert len(found) == 8 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-10
    for component in range(8):
        one = found[found["component"] == component + 1]
        assert np.allclose(np.sort(np.abs(one["whitened"])), np.sort(np.abs(expected[:, component])), atol=1e-9)
        assert np.allclose(one["explained"], values[-1 - component] / values.sum(), rtol=1e-9)
        assert sorted(one["deviation"]) == sorted(((n * x - sums) ** 2).sum(1))
    of = {(r["vec_id"], r["component"]): r["whitened"] for r in table.to_pylist()}
    assert np.isclose(abs(of[2**60 + 1, 1]), abs(expected[1, 0]), atol=1e-9)  # ids beyond a double's precision stay apart


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], 1, "k") for i in range(5)], SCHEMA)
    assert whiten(same).count() == 0 == whiten(same.limit(0)).count()
    on_a_line = spark.createDataFrame([(i, [i / 8, i / 4], 1, "k") for i in range(5)], SCHEMA)
    assert [r["component"] for r in whiten(on_a_line).collect()] == [1] * 5
