"""Approximate statistics for runs too large for exact ones.

Each uses a bounded-memory sketch or a sample whose error is stated:
HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles. Heavy threads are counted exactly, which costs no more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postclusters.config import ClusterConfig
from postclusters.functions import language_name
from postclusters.operators.kmeans import Centroid, assign, assign_models
from postclusters.operators.threads import select_answers

# Quantile summaries keep a rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_answered_questions_by_language(vectors: DataFrame, config: ClusterConfig) -> DataFrame:
    """Estimated distinct answered questions per language (HyperLogLog++, 1 % relative deviation)."""
    return vectors.groupBy("x").agg(
        F.approx_count_distinct("question_id", rsd=DISTINCT_RSD).cast("double").alias("estimate")
    ).select(language_name(F.col("x"), config.languages, config.lang_spread).alias("language"), "estimate")


def approx_high_score_quantiles_by_language(vectors: DataFrame, config: ClusterConfig) -> DataFrame:
    """Per language: exact vector count and approximate 50th, 90th and 99th percentile scores."""
    q = F.percentile_approx("y", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return vectors.groupBy("x").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        language_name(F.col("x"), config.languages, config.lang_spread).alias("language"),
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_cluster_median_score(vectors: DataFrame, centroids: Sequence[Centroid], config: ClusterConfig) -> DataFrame:
    """Per cluster: exact size and a median score within a rank error of 1 / 10 000."""
    labelled = assign(vectors.select("x", "y"), centroids, config)
    return labelled.groupBy("cx", "cy").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.percentile_approx("y", 0.5, QUANTILE_ACCURACY).cast("long").alias("median_score"),
    )


def approx_top_answered_questions(posts: DataFrame, share: float = 0.01) -> DataFrame:
    """Threads holding at least ``share`` of all answer rows, with their answer counts.

    The counts are exact: partial aggregation folds a hot thread into one row
    per task, so nothing is gained by estimating them.
    """
    answers = select_answers(posts).select("question_id")
    return (
        answers.groupBy("question_id")
        .agg(F.count(F.lit(1)).alias("n_answers"))
        .where(F.col("n_answers") >= F.lit(share * answers.count()))
    )


def sampled_sse_estimate(vectors: DataFrame, models: dict[str, Sequence[Centroid]], config: ClusterConfig,
                         fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Estimate each centroid set's SSE from a seeded sample of the vectors.

    Returns ``set_name, sample_fraction, sampled_vectors, sse_estimate,
    standard_error``: the sampled squared distances scaled by
    ``1 / fraction``, and the standard error of that scaled sum.
    """
    sample = vectors.select("x", "y").sample(withReplacement=False, fraction=fraction, seed=seed)
    specs = [((name,), cents) for name, cents in models.items()]
    labelled = assign_models(sample, specs, [("set_name", "string")], config)
    d2 = F.col("d2").cast(T.DoubleType())
    return labelled.groupBy("set_name").agg(
        F.count(F.lit(1)).alias("sampled_vectors"),
        (F.sum(d2) / F.lit(fraction)).alias("sse_estimate"),
        (F.sqrt(F.sum(d2 * d2) * F.lit(1.0 - fraction)) / F.lit(fraction)).alias("standard_error"),
    ).select("set_name", F.lit(float(fraction)).alias("sample_fraction"), "sampled_vectors",
             "sse_estimate", "standard_error")
