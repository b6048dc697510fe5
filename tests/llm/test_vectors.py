"""Vector operators and components against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from postclusters.llm.components import connected_components
from postclusters.llm.pivots import near_duplicate_vectors
from postclusters.llm.topk import quantized, top_k

SCHEMA = "vec_id long, embedding array<float>, label int, first int"
ODD = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7]


def made_up(seed: int) -> list[tuple]:
    """Groups of close vectors, exact copies, and vectors that can't be compared."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, 8))
    near = [centres[i % 20] + 0.02 * rng.normal(size=8) for i in range(300)]
    rows = [(i, [float(x) for x in np.float32(v)], i % 3 if i % 7 else None) for i, v in enumerate(near)]
    rows += [(300 + i, rows[i % 2][1], 1) for i in range(40)]
    return [(*r, 0) for r in rows + [(340 + i, v, 1) for i, v in enumerate(ODD)]]


def test_top_k_matches_brute_force(spark):
    rows = made_up(1)
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("vector", quantized(F.col("embedding")))
    whole = {i: np.floor(256 * np.array(v, dtype=float)) for i, v, *_ in rows[:340]} | {342: np.zeros(8)}
    expected = []
    for q in (i for i in whole if i % 9 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_k(vectors, F.col("vec_id") % 9 == 0).collect())) == sorted(expected)
    assert top_k(vectors.limit(0), F.col("vec_id") % 9 == 0).count() == 0


def test_near_duplicate_vectors_match_brute_force(spark):
    rows = made_up(2)
    able = [(i, np.array(v, dtype=float), label) for i, v, label, _ in rows[:340] if label is not None]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in able])
    label = np.array([x for *_, x in able])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    ids = np.array([i for i, *_ in able])
    component = ids.copy()
    for _ in ids:
        component = np.where(linked, component, 10**9).min(1)
    expected = {i: (0, i) for i, *_ in rows} | {
        i: (n - 1, c) for i, n, c in zip(ids.tolist(), linked.sum(1).tolist(), component.tolist())}
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(r["n_links"] <= expected[i][0] and r["kept"] == (r["component_id"] == i) for i, r in found.items())
    assert sum(r["n_links"] for r in found.values()) >= 0.9 * sum(n for n, _ in expected.values())
    assert sum(r["component_id"] == expected[i][1] for i, r in found.items()) >= 0.95 * len(rows)
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101 + i) for i in range(50)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r["node"]: r["root"] for r in found}
    assert len({roots[i] for i in range(61)}) == 1 == len({roots[i] for i in range(100, 151)})
    assert roots[0] != roots[100]
