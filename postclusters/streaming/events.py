"""Structured Streaming jobs over the posting stream.

Events carry a post's full state as of ``event_time``. The same event can be
delivered more than once (exact copies share ``event_id``), can arrive hours
late, and a post can have many events; its latest ``event_time`` (ties to
the highest ``event_id``) is its current version.

Every job reads the events with ``readStream``, keeps its state in Spark's
state store under a checkpoint folder, and writes through a sink that is
idempotent per micro-batch, so a restart from the checkpoint neither loses
nor doubles rows. ``trigger(availableNow=True)`` processes what has arrived
and stops; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postclusters.session import materialize
from postclusters.sources.tables import EVENT_SCHEMA, POSTING_FIELDS

EVENT_COLUMNS = ["event_id", "event_time", "arrival_time", *POSTING_FIELDS]

# An event is late when it reaches the stream more than this after it happened.
LATE_AFTER_SECONDS = 3600


def event_stream(spark: SparkSession, path: str, base_path: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """The events under ``path`` (a folder or a glob of Parquet files) as a stream."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path).select(*EVENT_COLUMNS)


def table_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ``post_events`` table of a table folder read as a stream."""
    # A one-character class makes the path a glob matching exactly that file.
    return event_stream(spark, f"{folder.rstrip('/')}/post_events.parque[t]", base_path=folder)


def lateness_seconds() -> F.Column:
    """``arrival_time − event_time`` in seconds with microsecond precision."""
    micros = F.unix_micros(F.col("arrival_time")) - F.unix_micros(F.col("event_time"))
    return micros.cast("double") / F.lit(1_000_000.0)


def is_late() -> F.Column:
    return (F.unix_micros(F.col("arrival_time")) - F.unix_micros(F.col("event_time"))) > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def run_available(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> StreamingQuery:
    """Run ``stream`` over everything available now through a per-batch ``sink``, then stop.

    The sink receives each micro-batch and its id and must be idempotent per
    id: a batch replayed after a restart overwrites its own earlier output.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def batch_folder_sink(output: str) -> Callable[[DataFrame, int], None]:
    """A sink writing batch ``n`` to ``output/batch=n``, replacing any earlier attempt of it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
    return write


def read_batches(spark: SparkSession, output: str, schema) -> DataFrame:
    """All batches written by :func:`batch_folder_sink`, without the batch column."""
    try:
        written = spark.read.schema(schema).parquet(output)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return written.drop("batch")


def dedupe_events(events: DataFrame, horizon: str | None = None) -> DataFrame:
    """One row per ``event_id``; replays are exact copies, so the first delivery is kept.

    Spark keeps the seen ids in the state store, keyed and spread by id.
    Without ``horizon`` every id is remembered, which is exact for replays
    arriving at any time. With a ``horizon`` such as ``"3 days"``, ids are
    forgotten once the stream's arrival-time watermark is that far past
    them, which bounds the state for replays known to come within it.
    """
    if horizon is None:
        return events.dropDuplicates(["event_id"])
    return events.withWatermark("arrival_time", horizon).dropDuplicatesWithinWatermark(["event_id"])


def late_events(events: DataFrame) -> DataFrame:
    """Distinct events that arrived more than an hour after they happened."""
    return (
        events.where(is_late())
        .dropDuplicates(["event_id"])
        .select("event_id", "id", "event_time", "arrival_time", lateness_seconds().alias("lateness_seconds"))
    )


def on_time_events(events: DataFrame) -> DataFrame:
    """Distinct events that arrived within an hour of happening."""
    return events.where(~is_late()).dropDuplicates(["event_id"])


def hourly_activity(clean: DataFrame) -> DataFrame:
    """Per UTC hour of ``event_time`` and posting type: distinct events and distinct posts."""
    hour = F.window("event_time", "1 hour")
    return clean.groupBy(hour.alias("w"), "posting_type").agg(
        F.countDistinct("event_id").alias("n_events"), F.countDistinct("id").alias("n_posts")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "posting_type", "n_events", "n_posts",
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Events that break the stream's rules, each with the first rule it breaks.

    ``answer_without_parent``: an answer with no parent; ``arrival_before_event``:
    it arrived before it happened; ``answer_before_question``: an answer to a
    question of the stream that happened before that question's first event.
    Late arrival alone is not a rule.
    """
    # Only answers look for a question; other events get keys of their own, so none gathers them.
    # The questions are written first: answers then meet a plain table, and Spark can split a hot thread.
    own = F.xxhash64("event_id")
    distinct = events.dropDuplicates(["event_id"]).withColumn(
        "asked", F.when(F.col("posting_type") == 2, F.col("parent_id"))).withColumn(
        "key", F.coalesce("asked", own))
    first_question = materialize(
        events.where(F.col("posting_type") == 1)
        .groupBy(F.col("id").alias("key"))
        .agg(F.min("event_time").alias("question_first"))
    )
    reason = (
        F.when((F.col("posting_type") == 2) & F.col("parent_id").isNull(), F.lit("answer_without_parent"))
        .when(F.col("arrival_time") < F.col("event_time"), F.lit("arrival_before_event"))
        .when((F.col("posting_type") == 2) & (F.col("question_first") > F.col("event_time")),
              F.lit("answer_before_question"))
    )
    return (
        distinct.join(first_question, "key", "left")
        .select("event_id", "id", "posting_type", "event_time", "arrival_time", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def closed_hourly_windows(events: DataFrame, allowed_lateness: str = "1 hour") -> DataFrame:
    """Hourly event counts per posting type, emitted once each window has closed.

    A watermark on ``event_time`` trails the latest event time seen by
    ``allowed_lateness``; a window is final, and appended exactly once, when
    the watermark passes its end. Replays are dropped within the watermark
    (copies share their event time), events later than an hour are left out,
    and the state kept is only the open windows.
    """
    return (
        events.withWatermark("event_time", allowed_lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
        .where(~is_late())
        .groupBy(F.window("event_time", "1 hour").alias("w"), "posting_type")
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "posting_type", "n_events")
    )


HOUR = 3_600_000_000  # microseconds
HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, posting_type int, n_events bigint, n_posts bigint"
STAGED_SCHEMA = "event_id bigint, event_time timestamp, posting_type int, id bigint, hour bigint, batch int, day bigint"


def track_hourly_activity(events: DataFrame, run: str) -> DataFrame:
    """Hourly distinct events and posts per posting type; each window is appended once, when it has closed.

    Later than an hour after its end, a window can only get late events, which
    don't count. So it closes once an arrival time has passed that point, and
    the batch that brings it appends the window to ``run/windows``. Where
    events are read out of the order of their arrival, on-time ones can still
    come for a closed window; their batch counts it again and writes it to
    ``run/corrections``. Distinct on-time events are staged by day of event
    time, so a batch reads only the days of the windows it closes or corrects.
    The result has the corrected counts, and adds the windows that are still
    open, counted when it is read.
    """
    spark = events.sparkSession
    hour = F.floor(F.unix_micros("event_time") / HOUR).cast("long")
    clean = on_time_events(events).select("event_id", "event_time", "arrival_time", "posting_type", "id",
                                          hour.alias("hour"))

    def staged(since: int | None, until: int | None) -> DataFrame:
        """On-time events of the hours from ``since`` to before ``until``."""
        rows = spark.read.schema(STAGED_SCHEMA).parquet(f"{run}/staged")
        if since is not None:
            rows = rows.where((F.col("day") >= since // 24) & (F.col("hour") >= since))
        if until is not None:
            rows = rows.where((F.col("day") <= until // 24) & (F.col("hour") < until))
        return rows

    def closed_before(batch_id: int) -> int | None:
        """The first hour that was still open after the batches before ``batch_id``."""
        if batch_id == 0:
            return None
        return spark.read.schema("hour bigint").parquet(f"{run}/open_from/batch={batch_id - 1}").first()[0]

    def sink(batch: DataFrame, batch_id: int) -> None:
        since = closed_before(batch_id)
        batch = batch.withColumn("day", F.floor(F.col("hour") / 24).cast("long")).persist()
        try:
            arrived = batch.agg(F.floor(F.max(F.unix_micros("arrival_time")) / HOUR)).first()[0]
            batch.drop("arrival_time").repartition("day", F.pmod("event_id", F.lit(16))).write.mode(
                "overwrite").partitionBy("day").parquet(f"{run}/staged/batch={batch_id}")
            again = [] if since is None else [r[0] for r in batch.where(F.col("hour") < since).select("hour").distinct().collect()]
        finally:
            batch.unpersist()
        if again:
            rows = staged(None, since).where(F.col("day").isin([*{h // 24 for h in again}]) & F.col("hour").isin(again))
            hourly_activity(rows).write.mode("overwrite").parquet(f"{run}/corrections/batch={batch_id}")
        until = since if arrived is None else max(arrived - 1, arrived - 1 if since is None else since)
        if until is not None and until != since:
            hourly_activity(staged(since, until)).write.mode("overwrite").parquet(f"{run}/windows/batch={batch_id}")
        spark.createDataFrame([(until,)], "hour bigint").write.mode("overwrite").parquet(
            f"{run}/open_from/batch={batch_id}")

    run_available(clean, f"{run}/_checkpoint", sink)
    # Counts only grow, so the largest of a window are its latest.
    appended = read_batches(spark, f"{run}/windows", HOURLY_SCHEMA).unionByName(
        read_batches(spark, f"{run}/corrections", HOURLY_SCHEMA)).groupBy("window_start", "window_end", "posting_type").agg(
        F.max("n_events").alias("n_events"), F.max("n_posts").alias("n_posts"))
    try:
        open_from = spark.read.schema("hour bigint").parquet(f"{run}/open_from").agg(F.max("hour")).first()[0]
        return appended.unionByName(hourly_activity(staged(open_from, None)))
    except AnalysisException:  # nothing has arrived yet
        return appended
