"""Cluster reports: size, dominant language, median score and the ranked summary.

A cluster is a distinct centroid value ``(cx, cy)``. All statistics are
computed from weighted points ``x, y, w`` already labelled with their
cluster, so every aggregation here runs over a table bounded by the
distinct points, and the medians are exact weighted medians.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postclusters.config import ClusterConfig
from postclusters.functions import language_name, report_line
from postclusters.operators.kmeans import Centroid, assign

SUMMARY_COLUMNS = ["rank", "cx", "cy", "language", "language_pct", "cluster_size", "median_score"]

REPORT_HEADER = ("CLUSTER INFORMATION:", "  Score  Language Questions", "=" * 48)


def labelled_points(points: DataFrame, centroids: Sequence[Centroid], config: ClusterConfig) -> DataFrame:
    """Weighted points with the value and squared distance of their nearest centroid."""
    return assign(points.select("x", "y", "w"), centroids, config)


def cluster_sizes(labelled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Number of vectors in each non-empty cluster: ``cx, cy, cluster_size``."""
    return labelled.groupBy(*keys, "cx", "cy").agg(F.sum("w").cast("long").alias("cluster_size"))


def cluster_dominant_language(labelled: DataFrame, config: ClusterConfig, keys: Sequence[str] = ()) -> DataFrame:
    """Most frequent language per cluster (ties to the lowest index) and its floored share."""
    keys = list(keys)
    per_x = labelled.groupBy(*keys, "cx", "cy", "x").agg(F.sum("w").alias("n"))
    top = per_x.groupBy(*keys, "cx", "cy").agg(
        F.max(F.struct(F.col("n"), (-F.col("x")).alias("neg_x"))).alias("top"),
        F.sum("n").alias("size"),
    )
    return top.select(
        *keys,
        "cx",
        "cy",
        language_name(-F.col("top.neg_x"), config.languages, config.lang_spread).alias("language"),
        F.expr("(top.n * 100) div size").cast("double").alias("language_pct"),
    )


def cluster_median_score(labelled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact median of y per cluster; an even count gives the truncated mean of the middle two."""
    return labelled.groupBy(*keys, "cx", "cy").agg(
        F.percentile(F.col("y"), F.lit(0.5), F.col("w")).alias("m")
    ).select(*keys, "cx", "cy", F.col("m").cast("long").alias("median_score"))


def cluster_statistics(labelled: DataFrame, config: ClusterConfig, keys: Sequence[str] = ()) -> DataFrame:
    """The summary columns of every non-empty cluster but the rank, and ``d2_sum``, from one aggregation.

    Each language has a sum of its own, so the points are labelled and read once.
    """
    index = F.floor(F.col("x") / F.lit(config.lang_spread))
    in_language = [F.struct(F.coalesce(F.sum(F.when(index == i, F.col("w"))), F.lit(0)).alias("n"), F.lit(-i).alias("neg_i"))
                   for i in range(len(config.languages))]
    names = F.array(*map(F.lit, config.languages))
    return labelled.groupBy(*keys, "cx", "cy").agg(
        F.sum("w").cast("long").alias("cluster_size"),
        F.percentile(F.col("y"), F.lit(0.5), F.col("w")).cast("long").alias("median_score"),
        F.array_max(F.array(*in_language)).alias("top"),  # ties to the lowest index
        F.sum(F.col("d2").cast(T.DecimalType(38, 0)) * F.col("w")).alias("d2_sum"),
    ).select(
        *keys, "cx", "cy", F.when(F.col("top.n") > 0, F.get(names, -F.col("top.neg_i"))).alias("language"),
        F.expr("(top.n * 100) div cluster_size").cast("double").alias("language_pct"), "cluster_size", "median_score", "d2_sum",
    )


def cluster_summary(labelled: DataFrame, config: ClusterConfig, keys: Sequence[str] = (),
                    sse: str | None = None) -> DataFrame:
    """One ranked row per non-empty cluster, highest median first, ties by ``cx, cy``.

    With ``keys`` (such as ``k``) the clusters of several models are
    summarized at once and ranked within each model. The ranking window
    runs over the summary, at most one row per centroid. ``sse`` names a column
    for the model's summed squared distance, if it is wanted.
    """
    model = Window.partitionBy(*keys)
    ranked = cluster_statistics(labelled, config, keys).withColumn(
        "rank", F.row_number().over(model.orderBy(F.desc("median_score"), "cx", "cy")))
    error = [F.sum("d2_sum").over(model).cast("double").alias(sse)] if sse else []
    return ranked.select(*keys, *SUMMARY_COLUMNS, *error)


def cluster_score_profile(labelled: DataFrame) -> DataFrame:
    """Per cluster: size, min, max and mean of y, and summed squared distance to the centroid."""
    exact = T.DecimalType(38, 0)
    return labelled.groupBy("cx", "cy").agg(
        F.sum("w").cast("long").alias("cluster_size"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        (F.sum(F.col("y").cast(exact) * F.col("w")).cast("double") / F.sum("w").cast("double")).alias("mean_y"),
        F.sum(F.col("d2").cast(exact) * F.col("w")).cast("double").alias("d2_sum"),
    )


def sse_by_language(labelled: DataFrame, config: ClusterConfig) -> DataFrame:
    """Vectors and summed squared distance per language of the point."""
    exact = T.DecimalType(38, 0)
    return labelled.groupBy("x").agg(
        F.sum("w").cast("long").alias("vectors"),
        F.sum(F.col("d2").cast(exact) * F.col("w")).cast("double").alias("sse"),
    ).select(language_name(F.col("x"), config.languages, config.lang_spread).alias("language"), "vectors", "sse")


def report_lines(summary: DataFrame) -> DataFrame:
    """The report line of each summary row: ``rank, line``."""
    return summary.select(
        "rank", report_line(F.col("median_score"), F.col("language"), F.col("cluster_size")).alias("line")
    )


def write_cluster_report(summary: DataFrame, output: str) -> DataFrame:
    """Write the fixed-width report and the summary table beside it under ``output``.

    ``output/report`` holds one text file: the three header lines, then the
    report lines in rank order (the share is not printed). ``output/summary``
    holds the summary table. Returns ``rank, line``.
    """
    spark = summary.sparkSession
    lines = report_lines(summary)
    header = spark.createDataFrame([(-len(REPORT_HEADER) + i, t) for i, t in enumerate(REPORT_HEADER)],
                                   "rank int, line string")
    (header.unionByName(lines).repartition(1).sortWithinPartitions("rank").select("line")
        .write.mode("overwrite").option("lineSep", "\n").text(f"{output}/report"))
    summary.write.mode("overwrite").parquet(f"{output}/summary")
    return lines


def write_cluster_reports(reports: DataFrame, keys: Sequence[tuple[str, str]], models: Sequence[tuple],
                          output: str) -> None:
    """Write one fixed-width report per model in a single job: ``output/<key>=<value>/.../part-*.txt``.

    ``reports`` holds the summary columns plus the key columns named in
    ``keys`` (name, type); ``models`` lists each model's key values. Each
    model's file holds the three header lines, then its lines in rank order.
    """
    spark = reports.sparkSession
    names = [n for n, _ in keys]
    header_rows = [(*model, -len(REPORT_HEADER) + i, text) for model in models for i, text in enumerate(REPORT_HEADER)]
    header = spark.createDataFrame(header_rows, ", ".join([f"{n} {t}" for n, t in keys] + ["rank int", "line string"]))
    lines = reports.select(*names, "rank", report_line(F.col("median_score"), F.col("language"),
                                                       F.col("cluster_size")).alias("line"))
    (header.unionByName(lines)
        .repartition(*names)
        .sortWithinPartitions(*names, "rank")
        .select(*names, "line")
        .write.mode("overwrite").partitionBy(*names).option("lineSep", "\n").text(output))


def language_cluster_spread(labelled: DataFrame, config: ClusterConfig) -> DataFrame:
    """Per language: its vectors, how many clusters hold them, and the largest cluster's share.

    ``largest_share`` is the percentage of the language's vectors in its
    largest cluster; a language spread thinly over many clusters is a sign
    that K is large for it.
    """
    per_cluster = labelled.groupBy("x", "cx", "cy").agg(F.sum("w").alias("n"))
    return per_cluster.groupBy("x").agg(
        F.sum("n").cast("long").alias("vectors"),
        F.count(F.lit(1)).alias("clusters"),
        F.max("n").cast("long").alias("largest_cluster"),
    ).select(
        language_name(F.col("x"), config.languages, config.lang_spread).alias("language"),
        "vectors",
        "clusters",
        "largest_cluster",
        (F.col("largest_cluster") * F.lit(100.0) / F.col("vectors")).alias("largest_share"),
    )
