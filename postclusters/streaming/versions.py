"""Current versions of posts from the stream, and what they change.

The stream's state is one row per post id: its latest version, picked by
``max(struct(event_time, event_id, ...))``. That aggregate ignores arrival
order and replays, so the state is the same however the events arrive. It
lives in Spark's state store keyed by post id; each micro-batch emits the
ids it changed, and those changes are appended to a change log that the
readers below compact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postclusters.config import ClusterConfig
from postclusters.functions import language_index
from postclusters.operators.features import vectorize_questions
from postclusters.operators.kmeans import assign
from postclusters.operators.report import cluster_summary, labelled_points
from postclusters.session import materialize
from postclusters.sources.tables import EVENT_SCHEMA, POSTING_FIELDS
from postclusters.streaming.events import batch_folder_sink, read_batches, run_available

VERSION_FIELDS = ["event_time", "event_id", *POSTING_FIELDS]

CHANGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("v", T.StructType([EVENT_SCHEMA[n] for n in VERSION_FIELDS]), True),
])


def latest_versions(events: DataFrame) -> DataFrame:
    """Per post id, the version with the latest event time (ties to the highest event id).

    Works on a bounded table and on a stream (as a stateful aggregation).
    """
    return events.groupBy("id").agg(F.max(F.struct(*[F.col(c) for c in VERSION_FIELDS])).alias("v"))


def track_versions(events: DataFrame, changes: str, checkpoint: str) -> None:
    """Run the version state over the available events, appending changed posts to ``changes``."""
    run_available(latest_versions(events), checkpoint, batch_folder_sink(changes), output_mode="update")


def current_versions(spark: SparkSession, changes: str) -> DataFrame:
    """Compact the change log: each post id's current version, as posting columns."""
    log = read_batches(spark, changes, CHANGE_SCHEMA)
    return log.groupBy("id").agg(F.max("v").alias("v")).select(*[F.col(f"v.{c}").alias(c) for c in POSTING_FIELDS])


def compact_versions(spark: SparkSession, changes: str, output: str) -> DataFrame:
    """Write the compacted current versions to ``output`` and return them read back.

    Readers of a long-running stream read this table plus the change-log
    batches written after it, instead of every batch since the start.
    """
    current_versions(spark, changes).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def upsert_posts(posts: DataFrame, current: DataFrame) -> DataFrame:
    """Merge current versions into the postings table by id.

    Rows of ids the stream never touched are kept unchanged, repeats
    included; every id of the stream appears once, as its current version.
    """
    untouched = posts.join(current.select("id"), "id", "left_anti").select(*POSTING_FIELDS)
    return untouched.unionByName(current.select(*POSTING_FIELDS))


def stream_high_scores(current: DataFrame) -> DataFrame:
    """Per question id answered in the stream: distinct answers and floored best current score."""
    answers = current.where((F.col("posting_type") == 2) & F.col("parent_id").isNotNull())
    return answers.groupBy(F.col("parent_id").alias("question_id")).agg(
        F.countDistinct("id").alias("n_answers"),
        F.greatest(F.max("score"), F.lit(0)).alias("high_score"),
    )


def stream_question_vectors(current: DataFrame, config: ClusterConfig) -> DataFrame:
    """Points of the stream's questions from their current tag and the stream's current answers."""
    questions = current.where(F.col("posting_type") == 1).select(
        F.col("id").alias("question_id"), language_index(F.col("tag"), config.languages).alias("lang_index")
    ).where(F.col("lang_index").isNotNull())
    return questions.join(stream_high_scores(current), "question_id").select(
        "question_id",
        (F.col("lang_index").cast("long") * F.lit(config.lang_spread)).alias("x"),
        F.col("high_score").cast("long").alias("y"),
    )


def refresh_vectors(posts: DataFrame, current: DataFrame, config: ClusterConfig) -> DataFrame:
    """Question points recomputed over the postings table with the stream merged in."""
    return vectorize_questions(upsert_posts(posts, current), config)


BUCKETS = 32  # parts of a stream's logs by key; a batch reads only those that hold a key of its own

LOG_PLACE = [T.StructField("batch", T.IntegerType()), T.StructField("bucket", T.IntegerType())]


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _write_buckets(rows: DataFrame, key: str, folder: str, batch_id: int) -> None:
    """Write ``rows`` as batch ``batch_id`` of the log in ``folder``, in buckets of ``key``; a large bucket has several writers."""
    spread = rows.sparkSession.sql("SELECT /*+ REBALANCE(bucket) */ * FROM {rows}", rows=rows.withColumn("bucket", _bucket(key)))
    spread.write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/batch={batch_id}")


def _read_buckets(keys: DataFrame, key: str, folder: str, schema: T.StructType, batches: range) -> DataFrame:
    """The rows that ``batches`` logged in ``folder`` for one of ``keys``, from the buckets that can hold them."""
    buckets = [r[0] for r in keys.select(_bucket(key)).distinct().collect()]  # at most BUCKETS numbers
    log = keys.sparkSession.read.schema(T.StructType([*schema, *LOG_PLACE])).parquet(folder)
    within = (F.col("batch") >= batches.start) & (F.col("batch") < batches.stop) & F.col("bucket").isin(buckets)
    return log.where(within).join(keys.select(key), key, "left_semi").drop("bucket")


def _question_of(version: str) -> Column:
    """The question whose result a version counts for: its own id, or an answer's parent."""
    kind = F.col(f"{version}.posting_type")
    return F.when(kind == 1, F.col(f"{version}.id")).when(kind == 2, F.col(f"{version}.parent_id"))


def touched_threads(batch: DataFrame, batch_id: int, run: str) -> tuple[DataFrame, DataFrame]:
    """``(touched, relevant)`` after the changes ``batch`` (``id, v``) of posts.

    ``touched`` holds the question ids the batch can affect: the questions it
    changed and the parents of the answers it changed, under their previous
    versions as well as their new ones. ``relevant`` has the current versions of
    those questions and of their answers. Two logs under ``run`` serve this, one
    by post and one by question. A post that leaves a question is logged there
    too, so a question's part of the log tells by itself which posts it has.
    """
    spark = batch.sparkSession
    _write_buckets(batch, "id", f"{run}/changes", batch_id)
    now = spark.read.schema(CHANGE_SCHEMA).parquet(f"{run}/changes/batch={batch_id}").select("id", "v")
    changed = now.withColumn("old", F.lit(None).cast(CHANGE_SCHEMA["v"].dataType))
    if batch_id > 0:
        before = _read_buckets(now, "id", f"{run}/changes", CHANGE_SCHEMA, range(batch_id))
        changed = now.join(before.groupBy("id").agg(F.max("v").alias("old")), "id", "left")
    questions = F.array_distinct(F.array(_question_of("v"), _question_of("old")))
    moved = changed.select("id", "v", F.explode(questions).alias("question_id")).where("question_id IS NOT NULL")
    _write_buckets(moved, "question_id", f"{run}/threads", batch_id)

    schema = T.StructType([*CHANGE_SCHEMA, T.StructField("question_id", T.LongType())])
    # Written once: later joins then meet a plain table, and Spark can split a hot thread.
    touched = materialize(spark.read.schema(schema).parquet(f"{run}/threads/batch={batch_id}").select("question_id").distinct())
    latest = _read_buckets(touched, "question_id", f"{run}/threads", schema, range(batch_id + 1)).groupBy(
        "question_id", "id").agg(F.max("v").alias("v"))
    return touched, latest.where(_question_of("v") == F.col("question_id")).select(
        *[F.col(f"v.{c}").alias(c) for c in POSTING_FIELDS])


def track_per_question(events: DataFrame, run: str, refresh: Callable[[DataFrame], DataFrame],
                       columns: Sequence[tuple[str, str]],
                       after_batch: Callable[[int, DataFrame, DataFrame], None] | None = None) -> DataFrame:
    """Keep a per-question result current as the stream changes posts.

    ``refresh(relevant)`` computes the result, keyed by ``question_id``, from
    the current versions of some questions and their answers. After each
    micro-batch it runs for the questions the batch touched only; their rows,
    or a removal mark for a question that lost its row, go to that batch's
    folder under ``run/results``. Restarting from the checkpoint replays a
    batch into its own folder. Returns the latest row of every question
    still present. ``after_batch(batch_id, new, old)``, when given, gets the
    rows of the touched questions after the batch and before it.
    """
    spark = events.sparkSession
    names = [n for n, _ in columns]
    schema = T.StructType.fromDDL(", ".join(["question_id bigint", *[f"{n} {t}" for n, t in columns], "present boolean"]))
    results = f"{run}/results"

    def latest(written: DataFrame) -> DataFrame:
        newest = written.groupBy("question_id").agg(F.max(F.struct("batch", *names, "present")).alias("r"))
        return newest.where(F.col("r.present")).select("question_id", *[F.col(f"r.{n}").alias(n) for n in names])

    def update(batch: DataFrame, batch_id: int) -> None:
        touched, relevant = touched_threads(batch, batch_id, run)
        rows = touched.join(refresh(relevant), "question_id", "left").select(
            "question_id", *names, F.col(names[0]).isNotNull().alias("present"))
        _write_buckets(rows, "question_id", results, batch_id)
        if after_batch is not None:
            new, old = (latest(_read_buckets(touched, "question_id", results, schema, batches))
                        for batches in (range(batch_id, batch_id + 1), range(batch_id)))
            after_batch(batch_id, new, old)

    run_available(latest_versions(events), f"{run}/_checkpoint", update, output_mode="update")
    try:
        return latest(spark.read.schema(T.StructType([*schema, *LOG_PLACE])).parquet(results))
    except AnalysisException:  # nothing has arrived yet
        return spark.createDataFrame([], schema).drop("present")


ASSIGN_COLUMNS = [("x", "bigint"), ("y", "bigint"), ("centroid_id", "bigint"), ("cx", "bigint"), ("cy", "bigint"),
                  ("d2", "bigint")]


def track_assignments(events: DataFrame, run: str, centroids, config: ClusterConfig) -> DataFrame:
    """Every stream question's nearest centroid, kept current as its answers change."""
    def refresh(relevant: DataFrame) -> DataFrame:
        vectors = stream_question_vectors(relevant, config)
        return assign(vectors, centroids, config).select("question_id", *[n for n, _ in ASSIGN_COLUMNS])

    return track_per_question(events, run, refresh, ASSIGN_COLUMNS)


def track_high_scores(events: DataFrame, run: str) -> DataFrame:
    """Every answered question's distinct answers and floored best current score, kept current."""
    return track_per_question(events, run, stream_high_scores, [("n_answers", "bigint"), ("high_score", "int")])


def track_question_vectors(events: DataFrame, run: str, config: ClusterConfig,
                           after_batch: Callable[[int, DataFrame, DataFrame], None] | None = None) -> DataFrame:
    """Points of the stream's questions, kept current as their tags and answers change."""
    return track_per_question(events, run, lambda relevant: stream_question_vectors(relevant, config),
                              [("x", "bigint"), ("y", "bigint")], after_batch)


def track_cluster_summary(events: DataFrame, run: str, centroids, config: ClusterConfig) -> DataFrame:
    """The cluster summary of the stream's questions, rewritten after every micro-batch.

    Each batch logs by how much it changed the number of questions at a point,
    and the summary is made from the sums of these changes, not from questions.
    """
    spark = events.sparkSession

    def summarize(batch_id: int, new: DataFrame, old: DataFrame) -> None:
        moves = new.select("x", "y", F.lit(1).alias("w")).unionByName(old.select("x", "y", F.lit(-1).alias("w")))
        moves.groupBy("x", "y").agg(F.sum("w").alias("w")).where("w <> 0").write.mode("overwrite").parquet(
            f"{run}/points/batch={batch_id}")
        points = spark.read.schema("x bigint, y bigint, w bigint, batch int").parquet(f"{run}/points").where(
            F.col("batch") <= batch_id).groupBy("x", "y").agg(F.sum("w").alias("w")).where("w > 0")
        cluster_summary(labelled_points(points, centroids, config), config).write.mode("overwrite").parquet(
            f"{run}/summary/batch={batch_id}")

    track_question_vectors(events, run, config, summarize)
    written = spark.read.parquet(f"{run}/summary")
    latest = written.agg(F.max("batch")).first()[0]
    return written.where(F.col("batch") == latest).drop("batch")
