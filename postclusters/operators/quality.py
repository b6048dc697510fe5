"""Data-quality and thread statistics over typed postings.

These answer the questions a run raises before clustering: how dirty the
postings are, which questions never reach the clustering, how large the
threads are, and which tags narrowly miss a language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postclusters.session import materialize
from postclusters.config import ClusterConfig
from postclusters.functions import language_index, language_name, score_bucket
from postclusters.operators.threads import ANSWER, QUESTION, chosen_questions, select_answers


def posting_profile(posts: DataFrame) -> DataFrame:
    """Per posting type: rows, distinct ids, NULL parents, NULL tags and the score range."""
    return posts.groupBy("posting_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count_if(F.col("parent_id").isNull()).alias("null_parent"),
        F.count_if(F.col("tag").isNull()).alias("null_tag"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: the copy smallest by (posting_type, accepted_answer_id, parent_id, score, tag)."""
    best = F.min(F.struct("posting_type", "accepted_answer_id", "parent_id", "score", "tag")).alias("p")
    return posts.groupBy("id").agg(best).select(
        "id", "p.posting_type", "p.accepted_answer_id", "p.parent_id", "p.score", "p.tag"
    )


def duplicate_question_ids(posts: DataFrame) -> DataFrame:
    """Question ids with two or more rows: rows and distinct versions of each."""
    version = F.struct("accepted_answer_id", "parent_id", "score", "tag")
    return (
        posts.where(F.col("posting_type") == QUESTION)
        .groupBy(F.col("id").alias("question_id"))
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct(version).alias("versions"))
        .where(F.col("copies") >= 2)
    )


def question_ids(posts: DataFrame) -> DataFrame:
    """Distinct ids that have a question row."""
    return posts.where(F.col("posting_type") == QUESTION).select(F.col("id").alias("question_id")).distinct()


def orphan_answers(posts: DataFrame) -> DataFrame:
    """Answer rows no question can take: no parent, or a parent id without a question row."""
    answers = posts.where(F.col("posting_type") == ANSWER).select(
        F.col("id").alias("answer_id"), "parent_id", "score"
    )
    parentless = answers.where(F.col("parent_id").isNull()).withColumn("reason", F.lit("no_parent"))
    # Distinct parents first, and written: the answers then meet a plain table, so Spark can split a hot thread.
    parents = answers.where(F.col("parent_id").isNotNull()).select("parent_id").distinct()
    absent = materialize(parents.join(question_ids(posts), F.col("parent_id") == F.col("question_id"), "left_anti"))
    missing = answers.join(absent, "parent_id").select(*answers.columns, F.lit("missing_question").alias("reason"))
    return parentless.unionByName(missing)


def answers_per_question(posts: DataFrame) -> DataFrame:
    """Answer rows and distinct answer ids per question id; 0 for unanswered questions.

    The distinct count groups by (question, answer id) first, which spreads a
    hot thread over as many keys as it has answers.
    """
    counts = select_answers(posts).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("n_answers"), F.countDistinct("answer_id").alias("distinct_answers")
    )
    return question_ids(posts).join(counts, "question_id", "left").select(
        "question_id",
        F.coalesce(F.col("n_answers"), F.lit(0)).cast("long").alias("n_answers"),
        F.coalesce(F.col("distinct_answers"), F.lit(0)).cast("long").alias("distinct_answers"),
    )


def top_answered_questions(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` questions with the most answer rows, ties by id, with their chosen tag.

    ``orderBy().limit()`` runs as a per-task top-n followed by one merge of
    at most ``n`` rows per task.
    """
    counts = select_answers(posts).groupBy("question_id").agg(F.count(F.lit(1)).alias("n_answers"))
    ranked = (
        question_ids(posts).join(counts, "question_id", "left")
        .select("question_id", F.coalesce(F.col("n_answers"), F.lit(0)).cast("long").alias("n_answers"))
        .orderBy(F.desc("n_answers"), "question_id")
        .limit(n)
    )
    tags = chosen_questions(posts).select("question_id", "tag")
    top = ranked.join(tags, "question_id", "left")
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_answers"), "question_id"))
    ).select("rank", "question_id", "n_answers", "tag")


def unanswered_questions_by_language(posts: DataFrame, config: ClusterConfig) -> DataFrame:
    """Per language: questions whose chosen tag names it, and how many of them have no answer."""
    questions = (
        chosen_questions(posts)
        .select("question_id", language_index(F.col("tag"), config.languages).alias("lang_index"))
        .where(F.col("lang_index").isNotNull())
    )
    answered = select_answers(posts).select("question_id").distinct().withColumn("answered", F.lit(True))
    return (
        questions.join(answered, "question_id", "left")
        .groupBy("lang_index")
        .agg(F.count(F.lit(1)).alias("questions"), F.count_if(F.col("answered").isNull()).alias("unanswered"))
        .select(
            F.element_at(F.array(*[F.lit(n) for n in config.languages]), F.col("lang_index") + 1).alias("language"),
            "questions",
            "unanswered",
        )
    )


def accepted_answer_outcome(posts: DataFrame) -> DataFrame:
    """For questions naming an accepted answer: whether it exists and whether it scored best.

    The accepted answer is found with an equi-join on ``(question, answer
    id)``, a key as spread as the answers themselves, so a hot thread does
    not concentrate in one task.
    """
    questions = chosen_questions(posts).where(F.col("accepted_answer_id").isNotNull()).select(
        "question_id", "accepted_answer_id"
    )
    answers = select_answers(posts)
    best = answers.groupBy("question_id").agg(F.max("score").alias("best_score"))
    accepted = (
        answers.join(
            questions,
            (answers["question_id"] == questions["question_id"]) & (answers["answer_id"] == questions["accepted_answer_id"]),
        )
        .groupBy(answers["question_id"].alias("question_id"))
        .agg(F.max(answers["score"]).alias("accepted_score"))
    )
    return (
        questions.join(accepted, "question_id", "left")
        .join(best, "question_id", "left")
        .select(
            "question_id",
            "accepted_answer_id",
            F.col("accepted_score").isNotNull().alias("accepted_found"),
            "accepted_score",
            "best_score",
            F.coalesce(F.col("accepted_score") == F.col("best_score"), F.lit(False)).alias("accepted_is_best"),
        )
    )


# Characters trimmed before a tag is compared without case: space, tab, CR, LF.
FOLD_TRIM = " \t\r\n"


def unmatched_tags(posts: DataFrame, config: ClusterConfig) -> DataFrame:
    """Question tags that name no language exactly, with the language each folds to.

    Folding trims spaces, tabs, carriage returns and line feeds from both ends
    and compares lower-cased; other look-alikes are left as they are.
    """
    folded = F.lower(F.btrim(F.col("tag"), F.lit(FOLD_TRIM)))
    fold_map = F.create_map(*[p for name in config.languages for p in (F.lit(name.lower()), F.lit(name))])
    return (
        posts.where((F.col("posting_type") == QUESTION) & F.col("tag").isNotNull())
        .where(language_index(F.col("tag"), config.languages).isNull())
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("questions"))
        .select("tag", "questions", F.try_element_at(fold_map, folded).alias("folds_to"))
    )


def language_high_score_rollup(vectors: DataFrame, config: ClusterConfig) -> DataFrame:
    """Per language with vectors: how many, and the sum, maximum and zero count of best scores."""
    return vectors.groupBy("x").agg(
        F.count(F.lit(1)).alias("vectors"),
        F.sum("y").cast("long").alias("sum_high_score"),
        F.max("y").cast("long").alias("max_high_score"),
        F.count_if(F.col("y") == 0).alias("zero_high_score"),
    ).select(language_name(F.col("x"), config.languages, config.lang_spread).alias("language"),
             "vectors", "sum_high_score", "max_high_score", "zero_high_score")


def high_score_histogram_by_language(vectors: DataFrame, config: ClusterConfig) -> DataFrame:
    """Vectors per language and power-of-two score bucket, with each bucket's bounds."""
    bucket = score_bucket(F.col("y"))
    return (
        vectors.select("x", bucket.alias("bucket"))
        .groupBy("x", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            language_name(F.col("x"), config.languages, config.lang_spread).alias("language"),
            "bucket",
            F.when(F.col("bucket") == 0, F.lit(0)).otherwise(F.expr("shiftleft(1L, bucket - 1)")).cast("long").alias("lower"),
            F.when(F.col("bucket") == 0, F.lit(0)).otherwise(F.expr("shiftleft(1L, bucket) - 1")).cast("long").alias("upper"),
            "n",
        )
    )
