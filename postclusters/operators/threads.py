"""Questions, answers and threads.

A question is a posting of type 1 keyed by its id; an answer is a posting of
type 2 keyed by the question it answers. Questions may occur more than once
under one id: the copy smallest by ``(accepted_answer_id, parent_id, score,
tag)``, NULLs first and tags by code point, is the one that counts.

Per-question results aggregate the answers *before* joining them to the
questions. Spark's partial aggregation then folds even a thread holding a
large share of all answers into one row per map task, so a hot thread never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postclusters.session import broadcast_if_small
from postclusters.sources.tables import POSTING_FIELDS

QUESTION = 1
ANSWER = 2


def select_questions(posts: DataFrame) -> DataFrame:
    """Question postings keyed by id, repeats kept: ``question_id, accepted_answer_id, score, tag``."""
    return posts.where(F.col("posting_type") == QUESTION).select(
        F.col("id").alias("question_id"), "accepted_answer_id", "score", "tag"
    )


def select_answers(posts: DataFrame) -> DataFrame:
    """Answer postings keyed by their question, repeats kept: ``question_id, answer_id, score``.

    Answers without a parent cannot join anything and are dropped here;
    answers whose parent is missing are kept.
    """
    return posts.where((F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("question_id"), F.col("id").alias("answer_id"), "score"
    )


def chosen_questions(posts: DataFrame) -> DataFrame:
    """One question row per id: the copy smallest by (accepted_answer_id, parent_id, score, tag).

    Returns the full posting columns with ``question_id`` in front.
    """
    best = F.min(F.struct("accepted_answer_id", "parent_id", "score", "tag")).alias("q")
    return (
        posts.where(F.col("posting_type") == QUESTION)
        .groupBy("id")
        .agg(best)
        .select(
            F.col("id").alias("question_id"),
            F.lit(QUESTION).alias("posting_type"),
            "id",
            "q.accepted_answer_id",
            "q.parent_id",
            "q.score",
            "q.tag",
        )
    )


def join_questions_answers(posts: DataFrame) -> DataFrame:
    """Every (question row, answer row) pair with the same question id, repeats multiplying.

    An inner equi-join: unanswered questions and orphan answers give no row.
    A hot thread is a skewed key on the answer side, which adaptive
    execution splits across tasks.
    """
    questions = select_questions(posts).select(
        "question_id", "accepted_answer_id", F.col("score").alias("question_score"), "tag"
    )
    answers = select_answers(posts).select(
        "question_id", "answer_id", F.col("score").alias("answer_score")
    )
    return questions.join(answers, "question_id", "inner").select(
        "question_id", "accepted_answer_id", "question_score", "tag", "answer_id", "answer_score"
    )


def answer_stats(posts: DataFrame) -> DataFrame:
    """Per answered question id: ``question_id, max_score, n_answers``, from answers alone."""
    return select_answers(posts).groupBy("question_id").agg(
        F.max("score").alias("max_score"), F.count(F.lit(1)).alias("n_answers")
    )


def group_threads(posts: DataFrame) -> DataFrame:
    """One row per answered question: its chosen copy and all its answers.

    ``answers`` holds every answer row of the thread, repeats kept, sorted by
    ``(id, score)``. The array is built with partial aggregation and sorted
    inside Spark; a thread row is as large as the thread itself.
    """
    fields = [F.col(c) for c in POSTING_FIELDS]
    answers = (
        posts.where((F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("question_id"))
        .agg(F.collect_list(F.struct(F.col("id").alias("k1"), F.col("score").alias("k2"),
                                     F.struct(*fields).alias("row"))).alias("a"))
        .select("question_id", F.transform(F.sort_array("a"), lambda e: e["row"]).alias("answers"))
    )
    questions = chosen_questions(posts).select(
        "question_id", F.struct(*fields).alias("question")
    )
    return questions.join(answers, "question_id", "inner").select("question_id", "question", "answers")


def question_high_score(posts: DataFrame) -> DataFrame:
    """Best answer score of each answered question, floored at 0: ``question_id, tag, high_score``.

    The question's own score and its accepted answer play no part; the
    inner join keeps unanswered questions and orphan answers out.
    """
    return (
        chosen_questions(posts)
        .select("question_id", "tag")
        .join(answer_stats(posts), "question_id", "inner")
        .select("question_id", "tag", F.greatest(F.col("max_score"), F.lit(0)).alias("high_score"))
    )


def thread_chunks(posts: DataFrame, most: int = 10_000) -> DataFrame:
    """Every thread's answers in rows of bounded size: ``question_id, chunk, answers``.

    Each answer row with a parent is in exactly one chunk of at most ``most``
    answers, sorted by ``(id, score)`` within it; chunk numbers are unique in a
    thread. Threads with more answers are dealt out before they are sorted,
    so no task holds a large one.
    """
    answers = posts.where((F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("question_id"), F.struct(*POSTING_FIELDS).alias("answer"))
    large = broadcast_if_small(answer_stats(posts).where(F.col("n_answers") > most).select(
        "question_id", F.ceil(F.col("n_answers") / most).alias("parts")))
    dealt = answers.join(large, "question_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.monotonically_increasing_id() % F.col("parts"))
    place = F.row_number().over(Window.partitionBy("question_id", "part").orderBy("answer.id", "answer.score"))
    chunk = F.col("part") + F.col("parts") * F.floor((place - 1) / most)
    return dealt.withColumn("chunk", chunk).groupBy("question_id", "chunk").agg(F.collect_list(
        F.struct(F.col("answer.id").alias("k1"), F.col("answer.score").alias("k2"), "answer")).alias("a")).select(
        "question_id", "chunk", F.transform(F.sort_array("a"), lambda e: e["answer"]).alias("answers"))
