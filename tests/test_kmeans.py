"""Integer k-means: hand-worked small cases, both search paths, batching,
resuming, and a plain-Python fit over real vectors."""

from __future__ import annotations

import tempfile

import pytest

from postclusters.config import ClusterConfig
from postclusters.operators import features, kmeans, report
from postclusters.plans import clustering, jobs
from postclusters.sources.tables import config_for
from tests.conftest import duck_for
from postclusters.reference_sql import reference_sql

ONE_LANGUAGE = ClusterConfig(k=1)


def points_df(spark, ys, x=0):
    return spark.createDataFrame([(x, y, 1) for y in ys], "x long, y long, w long")


def fit_trace(spark, ys, seeds, config):
    result = kmeans.fit_kmeans(points_df(spark, ys), [(i, 0, s) for i, s in enumerate(seeds)], config)
    state = result.states[config.k]
    passes = []
    for it in range(1, state.passes + 1):
        rows = sorted(h for h in state.history if h[1] == it)
        passes.append((tuple(h[6] for h in rows), sum(h[7] for h in rows)))
    return passes


# Small fits worked out by hand: points on x = 0, seeds, then the centroids
# and the total squared shift after each pass.
SMALL_FITS = [
    ([0, 2, 10, 100, 110], [0, 10], [((1, 73), 3970), ((4, 105), 1033), ((4, 105), 0)]),
    ([0, 1, 1, 1], [1], [((0,), 1)]),
    ([0, 0, 30], [0, 0], [((10, 10), 200), ((10, 10), 0)]),
    ([0, 40, 40, 40, 81, 190, 200, 200, 200, 310], [0, 81, 310],
     [((30, 135, 227), 10705), ((40, 135, 220), 149), ((40, 135, 220), 0)]),
]


@pytest.mark.parametrize("ys,seeds,expected", SMALL_FITS)
@pytest.mark.parametrize("spread", [50_000, 10])
def test_small_fits(spark, ys, seeds, expected, spread):
    # A spread of 10 is below the score range, which forces the full search.
    config = ONE_LANGUAGE.with_(k=len(seeds), lang_spread=spread)
    assert fit_trace(spark, ys, seeds, config) == expected


def test_distance_tie_goes_to_lowest_id(spark):
    pts = spark.createDataFrame([(7, 0, 5)], "question_id long, x long, y long")
    out = kmeans.assign_clusters(pts, [(0, 0, 10), (1, 0, 0)], ONE_LANGUAGE).collect()[0]
    assert (out["centroid_id"], out["d2"]) == (0, 25)


def test_empty_centroid_set_is_an_error(spark):
    empty = spark.createDataFrame([], "centroid_id long, cx long, cy long")
    with pytest.raises(ValueError):
        kmeans.collect_centroids(empty)


@pytest.mark.parametrize("pts,expected", [
    ([(0, 1), (0, 4), (50_000, 9)], ("JavaScript", 66.0, 3, 4)),
    ([(0, 1), (50_000, 4)], ("JavaScript", 50.0, 2, 2)),
])
def test_summary_floor_ties_and_even_median(spark, pts, expected):
    points = spark.createDataFrame([(x, y, 1) for x, y in pts], "x long, y long, w long")
    labelled = report.labelled_points(points, [(0, 0, 0)], ClusterConfig())
    row = report.cluster_summary(labelled, ClusterConfig()).collect()[0]
    assert (row["language"], row["language_pct"], row["cluster_size"], row["median_score"]) == expected


def brute_force_fit(vectors, seeds, eta, cap):
    """A plain-Python fit over every vector and every centroid."""
    cents = sorted(seeds)
    for it in range(1, cap + 1):
        sums = {}
        for x, y in vectors:
            best = min(((x - cx) ** 2 + (y - cy) ** 2, cid, cx, cy) for cid, cx, cy in cents)
            sx, sy, n = sums.get((best[2], best[3]), (0, 0, 0))
            sums[(best[2], best[3])] = (sx + x, sy + y, n + 1)
        new, shift = [], 0
        for cid, cx, cy in cents:
            if (cx, cy) in sums:
                sx, sy, n = sums[(cx, cy)]
                ncx, ncy = sx // n, sy // n
            else:
                ncx, ncy = cx, cy
            shift += (ncx - cx) ** 2 + (ncy - cy) ** 2
            new.append((cid, ncx, ncy))
        cents = new
        if shift < eta:
            return cents, it
    return cents, cap


@pytest.fixture(scope="module")
def real(spark, small_dir):
    config = config_for(spark, small_dir)
    vectors_sql = reference_sql("vectorize_questions")
    rows = duck_for(small_dir).execute(vectors_sql).fetchall()
    vectors = spark.createDataFrame(rows, "question_id long, x long, y long")
    return config, vectors, [(x, y) for _, x, y in rows]


@pytest.mark.parametrize("sse,signed,drop", [
    ([1000, 400, 380, 375], 30, 35),
    ([100, 200, 205, 300], 35, None),
    ([10, 20, 30, 40], 40, None),
    ([0, 0, 0, 0], 25, None),
])
def test_choose_k(spark, sse, signed, drop):
    curve = spark.createDataFrame(list(zip([25, 30, 35, 40], [float(s) for s in sse])), "k int, sse double")
    assert clustering.choose_k_signed(curve, 0.1).first()["k"] == signed
    if drop is not None:
        assert clustering.choose_k_drop(curve, 0.1).first()["k"] == drop


def test_choose_k_needs_two_candidates(spark):
    curve = spark.createDataFrame([(25, 1.0)], "k int, sse double")
    with pytest.raises(Exception):
        clustering.choose_k_signed(curve, 0.1).collect()


def test_best_of_seed_draws(spark, small_dir):
    out = tempfile.mkdtemp(prefix="draws-") + "/best"
    rows = jobs.fit_best_of_seeds(spark, small_dir, range(3), out, k=3).collect()
    assert [r["seed"] for r in rows] == [0, 1, 2]
    best = min(rows, key=lambda r: (r["sse"], r["seed"]))
    assert [r["chosen"] for r in rows] == [r is best for r in rows]
    for r in rows:  # no fit depends on the others
        alone = jobs.fit_kmeans(spark, small_dir, k=3, seed=r["seed"])
        vectors = jobs.vectorize_questions(spark, small_dir).selectExpr("x", "y", "1L AS w")
        centroids = kmeans.collect_centroids(alone)
        assert kmeans.clustering_sse(vectors, centroids, ClusterConfig()).first()["sse"] == r["sse"]
        if r is best:
            assert kmeans.collect_centroids(spark.read.parquet(f"{out}/centroids")) == centroids
