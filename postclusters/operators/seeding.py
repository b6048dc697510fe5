"""Stratified seeding: exactly K starting centroids per language.

Each language's vectors are ranked by a hash, the lower-case hex MD5 of
``'<seed>:<x>:<question_id>'``, ties by question id. A language with at
least K vectors takes ranks 1..K; a shorter language with n vectors fills
slot s with rank ``1 + h(s) mod n``, where ``h(s)`` is the first eight hex
digits of the MD5 of ``'<seed>:<x>:slot:<s>'``, so its seeds repeat.

Only the top K of each language are ever needed. They are found in two stages,
first within groups of tasks and then among the groups, and each task sends K
rows of a language at most, so no task reads K rows from every other one. No
join is needed: each candidate emits the slots it fills.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postclusters.config import ClusterConfig
from postclusters.functions import seed_rank_key, slot_hash


def first_of_each(rows: DataFrame, group: str, order: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each ``group`` in ``order``, with their ``rank``, found in two stages.

    With n shuffle partitions there are about sqrt(n) groups of tasks, so both
    stages bring together about ``k * sqrt(n)`` rows of a group.
    """
    shuffled = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = rows.withColumn("tasks", F.spark_partition_id() % (math.isqrt(shuffled) + 1))
    for keys in ([group, "tasks"], [group]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ranked = ranked.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.drop("tasks")


def ranked_candidates(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    """The first K vectors of each language in hash order: ``x, rank, question_id, y, n``.

    ``n`` is the number of candidates of the language, ``min(vectors, K)``;
    it is counted over the same partitioning as the ranking, so it costs no
    further shuffle.
    """
    keyed = vectors.select("question_id", "x", "y", seed_rank_key(seed, F.col("x"), F.col("question_id")).alias("hkey"))
    return (
        first_of_each(keyed, "x", ["hkey", "question_id"], k)
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("x")))
        .select("x", "rank", "question_id", "y", "n")
    )


def _draws(candidates: DataFrame, k: Column, seed: int) -> DataFrame:
    """The slots each candidate fills.

    A language with at least K candidates gives slot s to rank s. A shorter
    one gives slot s to rank ``1 + h(s) mod n``: each candidate tries all K
    slots and keeps those that draw it, at most K times n rows per language.
    """
    n = F.least(F.col("n"), k.cast("long"))
    full = n >= k
    slots = F.when(full, F.array(F.col("rank"))).otherwise(F.sequence(F.lit(1), k))
    drawn = candidates.withColumn("n_k", n).withColumn("full", full).withColumn("s", F.explode(slots))
    hit = F.lit(1) + F.pmod(slot_hash(seed, F.col("x"), F.col("s")), F.col("n_k"))
    return drawn.where(F.col("full") | (hit == F.col("rank")))


def _centroid_id(config: ClusterConfig, k: Column) -> Column:
    return (F.floor(F.col("x") / F.lit(config.lang_spread)) * k + F.col("s") - 1).cast("long").alias("centroid_id")


def sample_seeds(vectors: DataFrame, config: ClusterConfig, k: int | None = None) -> DataFrame:
    """K seeds for every language present: ``centroid_id, cx, cy, question_id``.

    ``centroid_id = language index × K + slot − 1``. With
    ``config.require_all_languages`` a language without vectors is an error.
    """
    k = config.k if k is None else k
    candidates = ranked_candidates(vectors, k, config.seed)
    if config.require_all_languages:
        present = candidates.select("x").distinct().count()
        if present != len(config.languages):
            raise ValueError(f"only {present} of {len(config.languages)} languages have vectors")
    return _draws(candidates, F.lit(k), config.seed).select(
        _centroid_id(config, F.lit(k)), F.col("x").alias("cx"), F.col("y").alias("cy"), "question_id"
    )


def sample_seeds_with_replacement(vectors: DataFrame, config: ClusterConfig, k: int | None = None) -> DataFrame:
    """Seeds of the languages with fewer than K vectors: K draws with replacement each."""
    k = config.k if k is None else k
    candidates = ranked_candidates(vectors, k, config.seed).where(F.col("n") < k)
    return _draws(candidates, F.lit(k), config.seed).select(
        _centroid_id(config, F.lit(k)), F.col("x").alias("cx"), F.col("y").alias("cy"), "question_id"
    )


def sample_seeds_many(vectors: DataFrame, config: ClusterConfig, k_values) -> DataFrame:
    """Seeds for several K at once: ``k, centroid_id, cx, cy``.

    The hash order is the same for every K, so one ranking to the largest K
    serves all: K's candidates are the ranks up to K.
    """
    top = max(k_values)
    candidates = ranked_candidates(vectors, top, config.seed)
    per_k = candidates.withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in k_values]))).where(
        F.col("rank") <= F.col("k")
    )
    return _draws(per_k, F.col("k"), config.seed).select(
        "k", _centroid_id(config, F.col("k")), F.col("x").alias("cx"), F.col("y").alias("cy")
    )
