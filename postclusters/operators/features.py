"""From scored questions to integer points.

A point is ``(x, y)`` with ``x = language index × lang_spread`` and ``y`` the
question's best answer score floored at 0. Only questions whose tag equals
a language exactly (case, spaces and Unicode all count) become points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postclusters.config import ClusterConfig
from postclusters.functions import language_index, language_name
from postclusters.operators.threads import answer_stats, chosen_questions
from postclusters.session import materialize

POINTS_PER_TASK = 4_000  # whose nearest centroids one task finds in a fit pass


def encode_language(scored: DataFrame, config: ClusterConfig) -> DataFrame:
    """Add ``lang_index`` to scored questions and drop those with a NULL or unknown tag."""
    return scored.withColumn("lang_index", language_index(F.col("tag"), config.languages)).where(
        F.col("lang_index").isNotNull()
    )


def vectorize_questions(posts: DataFrame, config: ClusterConfig) -> DataFrame:
    """Points of answered, language-tagged questions: ``question_id, x, y``.

    The language filter is applied to the chosen question copies before the
    join, and answers are reduced to one maximum per question first, so the
    join pairs two tables of at most one row per question id.
    """
    questions = (
        chosen_questions(posts)
        .select("question_id", language_index(F.col("tag"), config.languages).alias("lang_index"))
        .where(F.col("lang_index").isNotNull())
    )
    return questions.join(answer_stats(posts), "question_id", "inner").select(
        "question_id",
        (F.col("lang_index").cast("long") * F.lit(config.lang_spread)).alias("x"),
        F.greatest(F.col("max_score"), F.lit(0)).cast("long").alias("y"),
    )


def with_language(vectors: DataFrame, config: ClusterConfig, name: str = "language") -> DataFrame:
    """Add the language name of each point's x coordinate."""
    return vectors.withColumn(name, language_name(F.col("x"), config.languages, config.lang_spread))


def check_vector_count(vectors: DataFrame, expected: int | None) -> DataFrame:
    """One row ``actual, expected, ok``; ``ok`` is true when nothing is expected or the counts agree."""
    counted = vectors.agg(F.count(F.lit(1)).alias("actual"))
    exp = F.lit(expected).cast("long")
    return counted.select(
        "actual",
        exp.alias("expected"),
        (exp.isNull() | (F.col("actual") == exp)).alias("ok"),
    )


def require_vector_count(vectors: DataFrame, expected: int | None) -> int | None:
    """Fail the job when an expected vector count is set and differs; returns the count checked."""
    if expected is None:
        return None
    row = check_vector_count(vectors, expected).first()
    if not row["ok"]:
        raise ValueError(f"expected {expected} vectors, found {row['actual']}")
    return row["actual"]


def store_vectors(vectors: DataFrame, output: str, expected: int | None = None) -> int:
    """Write the vectors under ``output`` and return their number, counted while they are written.

    Fails when an expected number is set and differs.
    """
    counted = Observation("vectors")
    vectors.observe(counted, F.count(F.lit(1)).alias("actual")).write.parquet(output)
    actual = counted.get["actual"]
    if expected is not None and actual != expected:
        raise ValueError(f"expected {expected} vectors, found {actual}")
    return actual


def collapse_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct points with their multiplicity: ``x, y, w``.

    Every clustering statistic is a weighted sum over these points, and
    their number is bounded by the languages times the distinct scores,
    not by the number of questions.
    """
    return vectors.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))


def weighted_points(vectors: DataFrame) -> DataFrame:
    """Collapsed points with lineage cut, for the many passes of a fit.

    Every pass searches centroids for each point, so the points are dealt into
    tasks by their number: few points don't pay for many tasks.
    """
    points = materialize(collapse_vectors(vectors))
    tasks = -(-points.count() // POINTS_PER_TASK) or 1
    if tasks > points.rdd.getNumPartitions():
        return materialize(points.repartition(tasks, "x", "y"))
    return points.coalesce(tasks)


def materialize_vectors(vectors: DataFrame, config: ClusterConfig, output: str) -> DataFrame:
    """Write vectors partitioned by language, replacing any earlier table; returns it read back."""
    with_language(vectors, config).write.mode("overwrite").partitionBy("language").parquet(output)
    return vectors.sparkSession.read.parquet(output).select("question_id", "x", "y", "language")
