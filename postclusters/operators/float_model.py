"""A standard floating-point k-means model of the question points.

Unlike the integer fit, this is Spark MLlib's k-means: real-valued means,
k-means|| seeding and MLlib's own stopping rule. It runs on the weighted
points, so its cost follows the distinct points rather than the questions.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_float_kmeans(points: DataFrame, k: int, seed: int = 0, max_iterations: int = 50) -> DataFrame:
    """Fit MLlib k-means on weighted points ``x, y, w``.

    Returns one row per cluster that received points: ``cluster_id, cx, cy,
    cluster_size, sse`` with real-valued centres.
    """
    assembled = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        points.select(F.col("x").cast("double"), F.col("y").cast("double"), F.col("w").cast("double"))
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iterations, weightCol="w", featuresCol="features",
                   predictionCol="cluster_id").fit(assembled)
    centres = model.clusterCenters()
    spark = points.sparkSession
    centre_df = spark.createDataFrame([(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
                                      "cluster_id int, cx double, cy double")
    labelled = model.transform(assembled).join(F.broadcast(centre_df), "cluster_id")
    d2 = (F.col("x") - F.col("cx")) ** 2 + (F.col("y") - F.col("cy")) ** 2
    return labelled.groupBy("cluster_id", "cx", "cy").agg(
        F.sum("w").cast("long").alias("cluster_size"),
        F.sum(d2 * F.col("w")).alias("sse"),
    )
