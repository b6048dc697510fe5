"""Table-level streaming jobs: ``(spark, folder)`` in, a DataFrame out.

Each job streams ``post_events`` from ``folder`` through its stateful
operators into tables under ``run``, processes everything available, and
returns the written result read back. A call with the ``run`` of an earlier
one resumes where that one stopped; without it, a job starts afresh in a new
folder of the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postclusters.operators import features, kmeans
from postclusters.plans import clustering
from postclusters.session import scratch_path
from postclusters.sources.tables import (
    EVENT_SCHEMA,
    config_for,
    read_centroid_set,
    read_languages,
    read_post_events,
    read_posts,
)
from postclusters.streaming import events as ev
from postclusters.streaming import history, versions

REPORT_SET = "k45"

LATE_SCHEMA = "event_id bigint, id bigint, event_time timestamp, arrival_time timestamp, lateness_seconds double"
CLOSED_SCHEMA = "window_start timestamp, window_end timestamp, posting_type int, n_events bigint"


def _versions(spark: SparkSession, folder: str, run: str) -> DataFrame:
    versions.track_versions(ev.table_event_stream(spark, folder), f"{run}/changes", f"{run}/_checkpoint")
    return versions.current_versions(spark, f"{run}/changes")


def stream_dedupe_events(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Each event once, written to a table as the stream is read."""
    run = run or scratch_path(spark, "dedupe_events")
    ev.run_available(ev.dedupe_events(ev.table_event_stream(spark, folder)), f"{run}/_checkpoint",
                     ev.batch_folder_sink(f"{run}/events"))
    return ev.read_batches(spark, f"{run}/events", EVENT_SCHEMA).select(*ev.EVENT_COLUMNS)


def late_events(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Side table of events that arrived more than an hour late."""
    run = run or scratch_path(spark, "late_events")
    ev.run_available(ev.late_events(ev.table_event_stream(spark, folder)), f"{run}/_checkpoint",
                     ev.batch_folder_sink(f"{run}/late"))
    return ev.read_batches(spark, f"{run}/late", LATE_SCHEMA)


def stream_hourly_activity(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Hourly distinct events and posts per posting type, late events left out; closed hours are appended once."""
    return ev.track_hourly_activity(ev.table_event_stream(spark, folder), run or scratch_path(spark, "hourly"))


def validate_post_events(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Quarantine of events breaking the stream's rules; all events pass on unchanged."""
    run = run or scratch_path(spark, "validate_events")
    ev.run_available(ev.dedupe_events(ev.table_event_stream(spark, folder)), f"{run}/_checkpoint",
                     ev.batch_folder_sink(f"{run}/events"))
    flagged = ev.validate_events(ev.read_batches(spark, f"{run}/events", EVENT_SCHEMA))
    flagged.write.mode("overwrite").parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def upsert_posts_from_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The postings table with the stream's current versions merged in by id."""
    run = run or scratch_path(spark, "upsert")
    merged = versions.upsert_posts(read_posts(spark, folder), _versions(spark, folder, run))
    merged.write.mode("overwrite").parquet(f"{run}/posts")
    return spark.read.parquet(f"{run}/posts")


def stream_high_scores(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Running best current answer score per question, updated for the questions each batch touches."""
    return versions.track_high_scores(ev.table_event_stream(spark, folder), run or scratch_path(spark, "stream_scores"))


def stream_question_vectors(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Points of the questions created in the stream, updated for the questions each batch touches."""
    config = config_for(spark, folder)
    run = run or scratch_path(spark, "stream_vectors")
    return versions.track_question_vectors(ev.table_event_stream(spark, folder), run, config)


def stream_assign_questions(spark: SparkSession, folder: str, set_name: str = REPORT_SET,
                            run: str | None = None) -> DataFrame:
    """Nearest stored centroid of every stream question, updated after each micro-batch."""
    config = config_for(spark, folder)
    cents = kmeans.collect_centroids(read_centroid_set(spark, folder, set_name))
    run = run or scratch_path(spark, "stream_assign")
    return versions.track_assignments(ev.table_event_stream(spark, folder), run, cents, config)


def stream_cluster_summary(spark: SparkSession, folder: str, set_name: str = REPORT_SET,
                           run: str | None = None) -> DataFrame:
    """The complete cluster summary of the stream's questions, rewritten after every micro-batch."""
    config = config_for(spark, folder)
    cents = kmeans.collect_centroids(read_centroid_set(spark, folder, set_name))
    run = run or scratch_path(spark, "stream_summary")
    return versions.track_cluster_summary(ev.table_event_stream(spark, folder), run, cents, config)


def refresh_vectors_from_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Question points over the postings table after merging the stream, written and read back."""
    config = config_for(spark, folder)
    run = run or scratch_path(spark, "refresh_vectors")
    refreshed = versions.refresh_vectors(read_posts(spark, folder), _versions(spark, folder, run), config)
    refreshed.write.mode("overwrite").parquet(f"{run}/vectors")
    return spark.read.parquet(f"{run}/vectors")


def refresh_clusters_from_stream(spark: SparkSession, folder: str, run: str | None = None, **parameters) -> DataFrame:
    """How every cluster moved and grew when the last fit continues on the postings with the stream merged in.

    The merged postings, the refreshed centroids and their cluster report are
    written under ``run``; ``parameters`` are those of the config.
    """
    config = config_for(spark, folder, **parameters)
    run = run or scratch_path(spark, "refresh_clusters")
    posts = read_posts(spark, folder)
    merged = upsert_posts_from_stream(spark, folder, run)
    return clustering.refresh_clusters(features.vectorize_questions(posts, config),
                                       features.vectorize_questions(merged, config), config, f"{run}/model")


def stream_closed_windows(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Hourly on-time event counts per posting type, appended once per window as it closes."""
    run = run or scratch_path(spark, "closed_windows")
    ev.run_available(ev.closed_hourly_windows(ev.table_event_stream(spark, folder)), f"{run}/_checkpoint",
                     ev.batch_folder_sink(f"{run}/windows"))
    return ev.read_batches(spark, f"{run}/windows", CLOSED_SCHEMA)


def post_version_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every version of every post with its time of validity, written as a table and read back."""
    versions = history.post_version_history(read_post_events(spark, folder))
    output = output or scratch_path(spark, "version_history")
    versions.write.mode("overwrite").parquet(output)
    return spark.read.schema(versions.schema).parquet(output)


def first_answer_delay_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: questions, answered ones, and the median seconds until the first answer."""
    return history.first_answer_delay_by_language(read_post_events(spark, folder), read_languages(spark, folder))


def weekly_language_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per week's end and language: questions so far, answered ones, and their median best score."""
    return history.weekly_language_trend(read_post_events(spark, folder), read_languages(spark, folder))
