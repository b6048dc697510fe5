"""Streaming jobs: replays, late and out-of-order events, and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from postclusters.config import ClusterConfig
from postclusters.operators import features, report
from postclusters.sources.tables import EVENT_SCHEMA
from postclusters.streaming import events as ev
from postclusters.streaming import versions

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def event(eid, minutes, arrive_after_min, ptype, pid, parent=None, score=0, tag=None, accepted=None):
    t = T0 + dt.timedelta(minutes=minutes)
    return (eid, t, t + dt.timedelta(minutes=arrive_after_min), ptype, pid, accepted, parent, score, tag)


# Made-up events: post 100 re-scored twice (the middle version arrives
# last), a replayed event, a late event and an answer before its question.
BATCH_1 = [
    event(1, 0, 1, 1, 100, tag="Java"),
    event(2, 5, 1, 2, 101, parent=100, score=3),
    event(3, 30, 1, 2, 101, parent=100, score=9),
    event(3, 30, 1, 2, 101, parent=100, score=9),
]
BATCH_2 = [
    event(4, 10, 200, 2, 102, parent=100, score=-2),
    event(5, 20, 1, 2, 103, parent=200, score=4),
    event(6, 25, 1, 1, 200, tag="Python"),
    event(2, 5, 1, 2, 101, parent=100, score=3),
]


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_versions_survive_restart_and_replays(spark):
    src = tempfile.mkdtemp(prefix="events-")
    run = tempfile.mkdtemp(prefix="versions-")
    write_batch(spark, src, "b1", BATCH_1)
    stream = lambda: ev.event_stream(spark, f"{src}/*", base_path=src)
    versions.track_versions(stream(), f"{run}/changes", f"{run}/ckpt")
    write_batch(spark, src, "b2", BATCH_2)
    versions.track_versions(stream(), f"{run}/changes", f"{run}/ckpt")
    # A third run with nothing new must change nothing.
    versions.track_versions(stream(), f"{run}/changes", f"{run}/ckpt")
    current = {r["id"]: r for r in versions.current_versions(spark, f"{run}/changes").collect()}
    assert set(current) == {100, 101, 102, 103, 200}
    assert current[101]["score"] == 9
    scores = {r["question_id"]: (r["n_answers"], r["high_score"])
              for r in versions.stream_high_scores(versions.current_versions(spark, f"{run}/changes")).collect()}
    assert scores == {100: (2, 9), 200: (1, 4)}


def test_dedupe_late_and_validation(spark):
    events = spark.createDataFrame(BATCH_1 + BATCH_2, EVENT_SCHEMA)
    assert ev.dedupe_events(events).count() == 6
    late = ev.late_events(events).collect()
    assert [(r["event_id"], r["lateness_seconds"]) for r in late] == [(4, 12000.0)]
    flagged = {r["event_id"]: r["reason"] for r in ev.validate_events(events).collect()}
    assert flagged == {5: "answer_before_question"}


def test_hourly_activity_counts_distinct(spark):
    events = spark.createDataFrame(BATCH_1 + BATCH_2, EVENT_SCHEMA)
    rows = ev.hourly_activity(ev.on_time_events(events)).orderBy("posting_type").collect()
    assert [(r["posting_type"], r["n_events"], r["n_posts"]) for r in rows] == [(1, 2, 2), (2, 3, 2)]
    assert rows[0]["window_start"] == T0 and rows[0]["window_end"] == T0 + dt.timedelta(hours=1)


def test_upsert_keeps_untouched_rows_and_repeats(spark):
    posts = spark.createDataFrame(
        [(1, 100, None, None, 0, "Java"), (1, 7, None, None, 1, None), (1, 7, None, None, 1, None)],
        "posting_type int, id long, accepted_answer_id long, parent_id long, score int, tag string",
    )
    current = versions.latest_versions(spark.createDataFrame(BATCH_1 + BATCH_2, EVENT_SCHEMA)).select(
        *[F.col(f"v.{c}").alias(c) for c in ("posting_type", "id", "accepted_answer_id", "parent_id", "score", "tag")]
    )
    merged = versions.upsert_posts(posts, current).collect()
    assert sorted(r["id"] for r in merged) == [7, 7, 100, 101, 102, 103, 200]


def test_closed_windows_append_once(spark):
    src = tempfile.mkdtemp(prefix="events-")
    run = tempfile.mkdtemp(prefix="windows-")

    def hours(name, hs):
        # Made-up questions, three per hour, each arriving a minute after it happened.
        rows = [event(h * 100 + i, h * 60 + i, 1, 1, h * 100 + i) for h in hs for i in range(3)]
        write_batch(spark, src, name, rows)

    def run_once():
        stream = ev.event_stream(spark, f"{src}/*", base_path=src)
        ev.run_available(ev.closed_hourly_windows(stream), f"{run}/ckpt", ev.batch_folder_sink(f"{run}/out"))
        return sorted((r["window_start"].hour, r["n_events"]) for r in spark.read.parquet(f"{run}/out").collect())

    hours("a", [0, 1, 2])
    assert run_once() == [(12, 3)]
    hours("b", [3, 4, 5])
    assert run_once() == [(12, 3), (13, 3), (14, 3), (15, 3)]
    assert run_once() == [(12, 3), (13, 3), (14, 3), (15, 3)]


def test_assignments_follow_answers_across_batches(spark):
    src = tempfile.mkdtemp(prefix="events-")
    run = tempfile.mkdtemp(prefix="assign-")
    config = ClusterConfig()
    centroids = [(0, 50_000, 0), (1, 50_000, 10), (2, 150_000, 0)]
    # Made-up stream: question 100 (Java) answered with score 2, question 200
    # (Python) answered with 9; later the answer to 100 is re-scored to 9 and
    # the answer of 200 moves to 100, leaving 200 without answers.
    first = [
        event(1, 0, 1, 1, 100, tag="Java"), event(2, 1, 1, 2, 101, parent=100, score=2),
        event(3, 2, 1, 1, 200, tag="Python"), event(4, 3, 1, 2, 201, parent=200, score=9),
    ]
    second = [event(5, 10, 1, 2, 101, parent=100, score=9), event(6, 11, 1, 2, 201, parent=100, score=1)]
    write_batch(spark, src, "b1", first)
    stream = lambda: ev.event_stream(spark, f"{src}/*", base_path=src)
    got = {r["question_id"]: r["centroid_id"] for r in versions.track_assignments(stream(), run, centroids, config).collect()}
    assert got == {100: 0, 200: 2}
    write_batch(spark, src, "b2", second)
    got = {r["question_id"]: (r["centroid_id"], r["y"]) for r in
           versions.track_assignments(stream(), run, centroids, config).collect()}
    assert got == {100: (1, 9)}


def test_high_scores_follow_rescoring_across_batches(spark):
    src = tempfile.mkdtemp(prefix="events-")
    run = tempfile.mkdtemp(prefix="scores-")
    write_batch(spark, src, "b1", BATCH_1)
    stream = lambda: ev.event_stream(spark, f"{src}/*", base_path=src)
    first = {r["question_id"]: (r["n_answers"], r["high_score"]) for r in versions.track_high_scores(stream(), run).collect()}
    assert first == {100: (1, 9)}
    # Made-up re-score: the answer's newest version drops its score to -5.
    write_batch(spark, src, "b2", BATCH_2 + [event(7, 40, 1, 2, 101, parent=100, score=-5)])
    got = {r["question_id"]: (r["n_answers"], r["high_score"]) for r in versions.track_high_scores(stream(), run).collect()}
    assert got == {100: (2, 0), 200: (1, 4)}


def test_a_batch_reads_only_the_threads_it_touched(spark):
    """Made-up stream: many answered questions, then small batches that move and re-score single answers."""
    src = tempfile.mkdtemp(prefix="events-")
    run = tempfile.mkdtemp(prefix="summary-")
    config = ClusterConfig()
    centroids = [(0, 50_000, 0), (1, 150_000, 5)]
    relevant = []

    def refresh(current):
        relevant.append(current.count())
        return versions.stream_high_scores(current)

    many = [e for i in range(200) for e in (event(2 * i, i, 1, 1, 2 * i, tag="Java"),
                                            event(2 * i + 1, i, 1, 2, 2 * i + 1, parent=2 * i, score=i % 7))]
    batches = [many,
               [event(1001, 500, 1, 2, 1, parent=2, score=9)],      # leaves question 0 for question 2
               [event(1002, 510, 1, 2, 3, parent=2, score=-4), event(1003, 510, 1, 1, 4, tag="Python")],
               [event(1004, 520, 1, 3, 999)]]                        # belongs to no question
    for n, rows in enumerate(batches):
        write_batch(spark, src, f"b{n}", rows)
        stream = lambda: ev.event_stream(spark, f"{src}/*", base_path=src)
        scores = versions.track_per_question(stream(), f"{run}/scores", refresh, [("n_answers", "bigint"), ("high_score", "int")])
        summary = versions.track_cluster_summary(stream(), f"{run}/summary", centroids, config)
        events = spark.createDataFrame([e for b in batches[: n + 1] for e in b], EVENT_SCHEMA)
        current = versions.latest_versions(events).select("v.*")
        assert sorted(scores.collect()) == sorted(versions.stream_high_scores(current).collect())
        points = features.collapse_vectors(versions.stream_question_vectors(current, config))
        expected = report.cluster_summary(report.labelled_points(points, centroids, config), config)
        assert sorted(summary.select(expected.columns).collect()) == sorted(expected.collect())
    assert relevant == [400, 4, 5, 0]


def test_stream_jobs_equal_batch_reading(spark, odd_dir):
    from postclusters.sources.tables import read_post_events
    from postclusters.streaming import jobs

    batch = read_post_events(spark, odd_dir)
    streamed = jobs.stream_dedupe_events(spark, odd_dir)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.dropDuplicates(["event_id"]).collect()))
    run = tempfile.mkdtemp(prefix="versions-")
    versions.track_versions(ev.table_event_stream(spark, odd_dir), f"{run}/changes", f"{run}/ckpt")
    compacted = versions.compact_versions(spark, f"{run}/changes", f"{run}/current")
    expected = versions.latest_versions(batch).select("v.posting_type", "v.id", "v.accepted_answer_id",
                                                      "v.parent_id", "v.score", "v.tag")
    assert sorted(map(tuple, compacted.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_hourly_activity_appends_each_closed_hour_once(spark):
    src = tempfile.mkdtemp(prefix="events-")
    run = tempfile.mkdtemp(prefix="hourly-")

    def deliver(name, rows):
        write_batch(spark, src, name, rows)
        stream = ev.event_stream(spark, f"{src}/*", base_path=src)
        result = {(r["window_start"].hour, r["posting_type"]): (r["n_events"], r["n_posts"])
                  for r in ev.track_hourly_activity(stream, run).collect()}
        appended = sorted((r["window_start"].hour, r["posting_type"])
                          for r in ev.read_batches(spark, f"{run}/windows", ev.HOURLY_SCHEMA).collect())
        return result, appended

    assert deliver("b1", BATCH_1) == ({(12, 1): (1, 1), (12, 2): (2, 1)}, [])
    # Made-up later deliveries: more events for the open hour, one of them late; then two that close it.
    assert deliver("b2", BATCH_2) == ({(12, 1): (2, 2), (12, 2): (3, 2)}, [])
    expected = {(12, 1): (2, 2), (12, 2): (3, 2), (13, 1): (1, 1), (14, 1): (1, 1)}
    later = [event(8, 70, 1, 1, 300), event(9, 130, 1, 1, 301)]
    assert deliver("b3", later) == (expected, [(12, 1), (12, 2)])
    assert deliver("b4", [event(10, 200, 1, 1, 302)]) == (expected | {(15, 1): (1, 1)}, [(12, 1), (12, 2), (13, 1)])
    # Made-up on-time events of hours long closed, one of a type and one of an hour that had none.
    expected |= {(12, 1): (3, 3), (13, 2): (1, 1), (11, 1): (1, 1), (15, 1): (1, 1)}
    unordered = [event(11, 40, 1, 1, 303), event(12, 75, 1, 2, 304), event(13, -30, 1, 1, 305)]
    assert deliver("b5", unordered) == (expected, [(12, 1), (12, 2), (13, 1)])


def test_clusters_refreshed_from_the_stream(spark, odd_dir):
    from postclusters.operators import kmeans
    from postclusters.plans import jobs as table_jobs
    from postclusters.streaming import jobs

    run = tempfile.mkdtemp(prefix="refresh-") + "/run"
    moved = {r["centroid_id"]: r for r in jobs.refresh_clusters_from_stream(spark, odd_dir, run, k=3).collect()}
    first = {r["centroid_id"]: (r["cx"], r["cy"]) for r in table_jobs.fit_kmeans(spark, odd_dir, k=3).collect()}
    assert {i: (r["cx"], r["cy"]) for i, r in moved.items() if r["cx"] is not None} == first

    merged = jobs.refresh_vectors_from_stream(spark, odd_dir).selectExpr("x", "y", "1L AS w")
    assert {r["centroid_id"] // 3 * 50_000 for r in moved.values()} >= {r["x"] for r in merged.select("x").distinct().collect()}
    written = kmeans.collect_centroids(spark.read.parquet(f"{run}/model/centroids"))
    assert written == sorted((i, r["new_cx"], r["new_cy"]) for i, r in moved.items())
    # The refreshed model has settled: another step moves its centroids by less than the stop threshold.
    step = kmeans.update_centroids(merged, written, ClusterConfig(k=3))
    assert kmeans.centroid_shift(step, 20.0).first()["converged"]
    sizes = {(r["new_cx"], r["new_cy"]): r["new_size"] for r in moved.values()}
    assert sum(sizes.values()) == merged.count()
    report = [r["value"] for r in spark.read.text(f"{run}/model/report").collect()]
    assert report[0] == "CLUSTER INFORMATION:" and len(report) == 3 + sum(n > 0 for n in sizes.values())
