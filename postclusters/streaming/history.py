"""Histories kept by the posting stream: versions of posts, how soon questions are answered, weekly trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postclusters.session import materialize

DAY = 86_400_000_000  # microseconds
FIRST_MONDAY = 4 * DAY  # 5 January 1970
AROUND_MEDIAN = [0.499, 0.501]  # quantiles, estimated to a ten-thousandth, between which a median surely lies


def post_version_history(events: DataFrame) -> DataFrame:
    """Every version of every post with the time span in which it was valid.

    A post's versions follow each other by event time, ties by event id. The
    current one has no end. Replayed events count once.
    """
    in_order = Window.partitionBy("id").orderBy("event_time", "event_id")
    valid_to = F.lead("event_time").over(in_order)
    is_last = F.lead("event_id").over(in_order).isNull()
    return events.dropDuplicates(["event_id"]).select(
        "id", F.row_number().over(in_order).alias("version"), "event_id", F.col("event_time").alias("valid_from"),
        valid_to.alias("valid_to"), is_last.alias("is_current"),
        "posting_type", "accepted_answer_id", "parent_id", "score", "tag",
    )


def first_answer_delay_by_language(events: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Per language: questions, how many have an answer, and the median seconds until the first one.

    A question counts under the tag of its latest version. Its start is its
    earliest event; an answer stamped before that gives a negative delay.

    The median is exact, yet no task holds all delays of a language: estimated
    quantiles fence it in, and delays outside the fence only count as shorter or
    longer.
    """
    posts = events.groupBy("id").agg(
        F.max(F.struct("event_time", "event_id", "posting_type", "tag")).alias("latest"),
        F.min("event_time").alias("start"),
    )
    questions = posts.where((F.col("latest.posting_type") == 1) & F.col("latest.tag").isin(*languages))
    answers = events.where((F.col("posting_type") == 2) & F.col("parent_id").isNotNull()).groupBy(
        F.col("parent_id").alias("id")).agg(F.min("event_time").alias("answered"))
    delays = materialize(questions.join(answers, "id", "left").select(
        F.col("latest.tag").alias("language"), (F.unix_micros("answered") - F.unix_micros("start")).alias("delay")))
    fences = delays.groupBy("language").agg(F.percentile_approx("delay", AROUND_MEDIAN, 10_000).alias("fence"))
    fenced = F.least(F.greatest("delay", F.col("fence")[0] - 1), F.col("fence")[1] + 1)
    return delays.join(F.broadcast(fences), "language").groupBy("language").agg(  # one row per language
        F.count(F.lit(1)).alias("questions"),
        F.count("delay").alias("answered"),
        F.percentile(F.when(F.col("delay").isNotNull(), fenced / F.lit(1e6)), 0.5).alias("median_seconds"),
    )


def question_states(events: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """``tag, high_score, since, until``: how each question stood from one weekly snapshot up to another.

    Snapshot n is the n-th Monday after FIRST_MONDAY; ``until`` is the first one
    at which the state no longer holds. ``high_score`` is null while a question
    has no answer. A question has one row per change, not per week. Of its
    answers, only the best of those that hold over the same weeks is kept, so
    the answers of any thread fold into few rows on the way into the shuffle.
    """
    week = F.floor((F.unix_micros("event_time") - FIRST_MONDAY) / (7 * DAY)) + 1
    versions = events.groupBy("id", week.alias("since")).agg(
        F.max(F.struct("event_time", "event_id", "posting_type", "parent_id", "score", "tag")).alias("v"))
    last = events.agg(F.max(week)).first()[0]
    replaced = F.lead("since").over(Window.partitionBy("id").orderBy("since"))
    spans = versions.select("id", "v.*", "since", F.coalesce(replaced, F.lit(last).cast("long") + 1).alias("until"))
    tags = spans.where((F.col("posting_type") == 1) & F.col("tag").isin(*languages)).groupBy("id").agg(
        F.collect_list(F.struct("since", "until", "tag")).alias("tags"))
    scores = spans.where((F.col("posting_type") == 2) & F.col("parent_id").isNotNull()).groupBy(
        F.col("parent_id").alias("id"), "since", "until").agg(
        F.greatest(F.max("score"), F.lit(0)).alias("score")).groupBy("id").agg(
        F.collect_list(F.struct("since", "until", "score")).alias("scores"))
    known = tags.join(scores, "id", "left").withColumn("scores", F.coalesce("scores", F.array()))
    turns = F.array_sort(F.array_distinct(F.concat(*[F.col(kind)[end] for kind in ("tags", "scores")
                                                     for end in ("since", "until")])))

    def state(at: Column, i: Column) -> Column:
        holding = lambda spans: F.filter(spans, lambda s: (s["since"] <= at) & (at < s["until"]))
        return F.struct(F.get(holding("tags"), F.lit(0))["tag"].alias("tag"),
                        F.array_max(holding("scores")["score"]).alias("high_score"),
                        at.alias("since"), F.get("turns", i + 1).alias("until"))

    return known.withColumn("turns", turns).select(F.inline(F.transform("turns", state))).where("tag IS NOT NULL")


def weekly_language_trend(events: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Per Monday 00:00 UTC and language: its questions by then, the answered ones and their median best score.

    A snapshot knows the events before it, however late they arrived. Questions
    are counted where their state begins and taken off where it ends; these
    changes are added up over the weeks per language and score.
    """
    held = question_states(events, languages).groupBy("tag", "high_score", "since", "until").agg(F.count("*").alias("n"))
    changes = held.select("tag", "high_score", F.inline(F.array(
        F.struct(F.col("since").alias("week"), F.col("n").alias("change")),
        F.struct(F.col("until").alias("week"), (-F.col("n")).alias("change")),
    ))).groupBy("tag", "high_score", "week").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy("tag", "high_score").orderBy("week")
    counts = changes.select("tag", "high_score", "week", F.lead("week").over(in_order).alias("next"),
                            F.sum("change").over(in_order).alias("n")).where("n > 0")
    return counts.select("tag", "high_score", "n", F.explode(F.sequence("week", F.col("next") - 1)).alias("week")).groupBy(
        F.timestamp_micros(F.col("week") * (7 * DAY) + FIRST_MONDAY).alias("snapshot_time"), F.col("tag").alias("language")
    ).agg(
        F.sum("n").alias("questions"),
        F.coalesce(F.sum(F.when(F.col("high_score").isNotNull(), F.col("n"))), F.lit(0)).alias("answered"),
        F.percentile("high_score", 0.5, F.col("n")).cast("long").alias("median_high_score"),
    )
