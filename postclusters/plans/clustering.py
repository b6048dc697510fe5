"""Whole clustering runs: vectors to fitted models, reports and the choice of K.

A run reads the vectors once, collapses them to weighted points, cuts the
lineage there, and fits every model it needs in one batched loop. Reports
for several models are built in one plan keyed by the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postclusters.config import ClusterConfig
from postclusters.operators.features import require_vector_count, weighted_points
from postclusters.operators.kmeans import (
    Centroid,
    FitResult,
    centroids_frame,
    collect_centroids,
    fit_kmeans,
    fit_many,
    assign_models,
    history_frame,
)
from postclusters.operators.report import (
    SUMMARY_COLUMNS,
    cluster_sizes,
    cluster_summary,
    labelled_points,
    write_cluster_report,
    write_cluster_reports,
)
from postclusters.operators.seeding import sample_seeds, sample_seeds_many
from postclusters.session import materialize


@dataclass
class Model:
    """One set of centroids to report on, named by a section and K."""

    section: str
    k: int
    centroids: list[Centroid]


def seeds_for(vectors: DataFrame, config: ClusterConfig, k_values: Sequence[int]) -> dict[int, list[Centroid]]:
    """Hash seeds for each K, brought to the driver (at most K per language each)."""
    if len(k_values) == 1:
        k = k_values[0]
        return {k: collect_centroids(sample_seeds(vectors, config, k))}
    rows = sample_seeds_many(vectors, config, k_values).collect()
    seeds: dict[int, list[Centroid]] = {int(k): [] for k in k_values}
    for r in rows:
        seeds[int(r["k"])].append((int(r["centroid_id"]), int(r["cx"]), int(r["cy"])))
    return {k: sorted(v) for k, v in seeds.items()}


def fit_vectors(vectors: DataFrame, config: ClusterConfig, k_values: Sequence[int],
                caps: dict[int, int] | None = None, state_dir: str | None = None) -> tuple[DataFrame, FitResult]:
    """Collapse the vectors and fit every K of ``k_values`` from its own seeds.

    The vectors feed both the weighted points and the seeds, so they are kept
    (memory, then disk) until both are taken and released before the passes.
    """
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        points = weighted_points(vectors)
        seeds = seeds_for(vectors, config, list(k_values))
    finally:
        vectors.unpersist()
    return points, fit_many(points, seeds, config, caps=caps, state_dir=state_dir)


def fit_seed_draws(vectors: DataFrame, config: ClusterConfig, draws: Sequence[int]) -> tuple[DataFrame, FitResult]:
    """Fit K = ``config.k`` from the seeds of every draw, all in the same passes; the result is keyed by draw."""
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        points = weighted_points(vectors)
        drawn = [sample_seeds(vectors, config.with_(seed=d)).withColumn("draw", F.lit(d)) for d in draws]
        seeds: dict[int, list[Centroid]] = {d: [] for d in draws}
        for r in reduce(DataFrame.unionByName, drawn).collect():  # K per language and draw
            seeds[r["draw"]].append((r["centroid_id"], r["cx"], r["cy"]))
    finally:
        vectors.unpersist()
    return points, fit_many(points, seeds, config)


def labelled_models(points: DataFrame, models: Sequence[Model], config: ClusterConfig) -> DataFrame:
    """Weighted points labelled under every model at once: ``section, k, x, y, w, cx, cy, d2``."""
    specs = [((m.section, m.k), m.centroids) for m in models]
    labelled = assign_models(points.select("x", "y", "w"), specs, [("section", "string"), ("k", "int")], config)
    return labelled.select("section", "k", "x", "y", "w", "cx", "cy", "d2")


def model_sse(labelled: DataFrame) -> DataFrame:
    """Summed squared distance per model: ``section, k, sse``."""
    exact = T.DecimalType(38, 0)
    return labelled.groupBy("section", "k").agg(
        F.sum(F.col("d2").cast(exact) * F.col("w")).cast("double").alias("sse")
    )


def model_reports(points: DataFrame, models: Sequence[Model], config: ClusterConfig) -> DataFrame:
    """Cluster summary plus the model's SSE for every model: ``section, k, <summary>, sse``."""
    return cluster_summary(labelled_models(points, models, config), config, keys=["section", "k"], sse="sse")


def summarize(points: DataFrame, centroids: Sequence[Centroid], config: ClusterConfig, k: int) -> DataFrame:
    """The ranked cluster summary of one model."""
    return model_reports(points, [Model("model", k, list(centroids))], config).select(*SUMMARY_COLUMNS)


# ---------------------------------------------------------------------------
# Choice of K


def choose_k_signed(curve: DataFrame, ratio: float) -> DataFrame:
    """The elbow rule kept with its flaw: first k whose signed SSE difference is below
    ``ratio`` times the largest difference, else the first k with the largest SSE.

    A strictly falling curve makes every difference negative, so the second
    candidate always wins. The curve has one row per candidate, so its
    windows span a handful of rows.
    """
    ordered = Window.orderBy("k")
    whole = Window.partitionBy()
    c = (
        curve.withColumn("d", F.col("sse") - F.lag("sse").over(ordered))
        .withColumn("max_d", F.max("d").over(whole))
        .withColumn("max_sse", F.max("sse").over(whole))
        .withColumn("n", F.count(F.lit(1)).over(whole))
    )
    picked = F.min(F.when(F.col("d") < F.lit(ratio) * F.col("max_d"), F.col("k")))
    fallback = F.min(F.when(F.col("sse") == F.col("max_sse"), F.col("k")))
    return c.agg(
        F.when(F.max("n") < 2, F.raise_error(F.lit("choosing K needs at least two candidates")))
        .otherwise(F.coalesce(picked, fallback)).cast("int").alias("k")
    )


def choose_k_drop(curve: DataFrame, ratio: float) -> DataFrame:
    """Corrected rule: first k whose SSE drop is below ``ratio`` times the largest drop, else the last k."""
    ordered = Window.orderBy("k")
    whole = Window.partitionBy()
    c = (
        curve.withColumn("drop", F.lag("sse").over(ordered) - F.col("sse"))
        .withColumn("max_drop", F.max("drop").over(whole))
        .withColumn("n", F.count(F.lit(1)).over(whole))
    )
    picked = F.min(F.when(F.col("drop") < F.lit(ratio) * F.col("max_drop"), F.col("k")))
    return c.agg(
        F.when(F.max("n") < 2, F.raise_error(F.lit("choosing K needs at least two candidates")))
        .otherwise(F.coalesce(picked, F.max("k"))).cast("int").alias("k")
    )


def sse_curve_of(points: DataFrame, result: FitResult, config: ClusterConfig,
                 k_values: Sequence[int], cap: int | None = None) -> DataFrame:
    """``k, sse`` of each candidate's fit (under ``cap``, or its own cap when None)."""
    models = [Model("curve", k, result.centroids(k) if cap is None else result.centroids_at(k, cap))
              for k in k_values]
    return model_sse(labelled_models(points, models, config)).select("k", "sse")


# ---------------------------------------------------------------------------
# Whole runs


def cluster_vectors(vectors: DataFrame, config: ClusterConfig, output: str | None = None,
                    state_dir: str | None = None) -> DataFrame:
    """The main job on vectors: fit K = ``config.k`` from hash seeds and report its clusters.

    With ``output``, the fit trace, the fixed-width report and the summary
    table are written there.
    """
    require_vector_count(vectors, config.expected_vectors)
    points, result = fit_vectors(vectors, config, [config.k], state_dir=state_dir)
    summary = summarize(points, result.centroids(config.k), config, config.k)
    if output is not None:
        # The summary has at most one row per centroid; keep it for its several writes.
        summary = materialize(summary)
        history_frame(vectors.sparkSession, result).write.mode("overwrite").parquet(f"{output}/trace")
        write_cluster_report(summary, output)
    return summary


def best_of_seeds(vectors: DataFrame, config: ClusterConfig, draws: Sequence[int], output: str) -> DataFrame:
    """One row per seed draw: ``seed, passes, final_shift, sse, chosen``.

    The fit with the smallest exact SSE is chosen, ties going to the lowest
    seed. Its centroids, report and summary are written under ``output``.
    """
    spark = vectors.sparkSession
    points, result = fit_seed_draws(vectors, config, draws)
    models = [Model("draw", d, result.centroids(d)) for d in draws]
    exact = F.sum(F.col("d2").cast(T.DecimalType(38, 0)) * F.col("w")).alias("sse")
    sse = {r["k"]: r["sse"] for r in labelled_models(points, models, config).groupBy("k").agg(exact).collect()}
    best = min(draws, key=lambda d: (sse[d], d))
    centroids_frame(spark, result.centroids(best)).write.mode("overwrite").parquet(f"{output}/centroids")
    write_cluster_report(materialize(summarize(points, result.centroids(best), config, config.k)), output)
    rows = [(d, result.states[d].passes, result.states[d].last_shift, float(sse[d]), d == best) for d in draws]
    return spark.createDataFrame(rows, "seed int, passes int, final_shift double, sse double, chosen boolean")


def refresh_clusters(vectors: DataFrame, merged: DataFrame, config: ClusterConfig, output: str) -> DataFrame:
    """Fit ``vectors``, continue that fit on ``merged``, and show how every cluster moved and grew.

    One row per centroid: ``centroid_id, cx, cy, new_cx, new_cy, old_size,
    new_size``. A language that only ``merged`` has joins with its own hash
    seeds and has no old values. The refreshed centroids, their report and
    summary are written under ``output``.
    """
    spark = vectors.sparkSession
    points, first = fit_vectors(vectors, config, [config.k])
    old = first.centroids(config.k)
    merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new_points = weighted_points(merged)
        fitted = sorted({cid // config.k * config.lang_spread for cid, _, _ in old})
        joining = sample_seeds(merged.where(~F.col("x").isin(fitted)), config.with_(require_all_languages=False))
        seeds = [(r["centroid_id"], r["cx"], r["cy"]) for r in joining.collect()]  # K per language
    finally:
        merged.unpersist()
    new = fit_kmeans(new_points, old + seeds, config).centroids(config.k)
    centroids_frame(spark, new).write.mode("overwrite").parquet(f"{output}/centroids")
    write_cluster_report(materialize(summarize(new_points, new, config, config.k)), output)

    def sized(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
        sizes = cluster_sizes(labelled_points(points, centroids, config))
        return centroids_frame(spark, centroids).join(sizes, ["cx", "cy"], "left").select(
            "centroid_id", "cx", "cy", F.coalesce("cluster_size", F.lit(0)).alias("size"))

    after = sized(new_points, new).toDF("centroid_id", "new_cx", "new_cy", "new_size")
    return after.join(sized(points, old).withColumnRenamed("size", "old_size"), "centroid_id", "left").select(
        "centroid_id", "cx", "cy", "new_cx", "new_cy", "old_size", "new_size")


def fit_summary(points: DataFrame, result: FitResult, config: ClusterConfig, k_values: Sequence[int]) -> DataFrame:
    """Per K: passes, final shift, SSE, distinct centroids left and the stop reason."""
    spark = points.sparkSession
    rows = []
    for k in k_values:
        s = result.states[k]
        rows.append((int(k), s.passes, float(s.last_shift), len({(cx, cy) for _, cx, cy in s.centroids}),
                     s.stop_reason))
    facts = spark.createDataFrame(
        rows, "k int, passes int, final_shift double, distinct_centroids long, stop_reason string"
    )
    return facts.join(sse_curve_of(points, result, config, k_values), "k").select(
        "k", "passes", "final_shift", "sse", "distinct_centroids", "stop_reason"
    )


def clustering_study(vectors: DataFrame, config: ClusterConfig, output: str | None = None,
                     state_dir: str | None = None) -> DataFrame:
    """The whole study: single fit, report sweep, SSE curve, choice of K and refit.

    Every fit starts from the hash seeds of its K. A fit under a smaller pass
    cap is a prefix of the same fit under a larger one, so one batched fit
    of all K at the full cap yields the single fit, the sweep's fits (cap
    ``121 − K``), the curve and the refit. Rows: ``section, k, <summary>, sse``.
    """
    require_vector_count(vectors, config.expected_vectors)
    k_values = sorted(set(config.k_values) | {config.k})
    points, result = fit_vectors(vectors, config, k_values, state_dir=state_dir)
    curve = materialize(sse_curve_of(points, result, config, config.k_values))
    chosen = int(choose_k_signed(curve, config.elbow_ratio).first()["k"])
    models = [Model("single", config.k, result.centroids(config.k))]
    models += [Model("sweep", k, result.centroids_at(k, config.report_cap(k))) for k in config.k_values]
    models.append(Model("chosen", chosen, result.centroids_at(chosen, config.report_cap(chosen))))
    reports = model_reports(points, models, config)
    if output is not None:
        # At most one row per model and centroid; computed once for all the reports written.
        reports = materialize(reports)
        spark = vectors.sparkSession
        trace = history_frame(spark, result, [config.k]).drop("k")
        trace.write.mode("overwrite").parquet(f"{output}/trace_single")
        curve.write.mode("overwrite").parquet(f"{output}/sse_curve")
        spark.createDataFrame([(chosen,)], "k int").write.mode("overwrite").parquet(f"{output}/chosen_k")
        reports.write.mode("overwrite").partitionBy("section", "k").parquet(f"{output}/summaries")
        write_cluster_reports(reports, [("section", "string"), ("k", "int")],
                              [(m.section, m.k) for m in models], f"{output}/reports")
    return reports
