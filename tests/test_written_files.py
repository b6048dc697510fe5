"""The files that whole clustering runs write."""

from __future__ import annotations

import tempfile

from postclusters.operators.features import vectorize_questions
from postclusters.operators.report import REPORT_HEADER
from postclusters.plans import clustering
from postclusters.sources.tables import config_for, read_posts


def report_of(path: str, spark) -> list[str]:
    return [r["value"] for r in spark.read.text(path).collect()]


def expected_report(rows) -> tuple[list[str], list[tuple]]:
    """The header; and median, language and size of each cluster in rank order."""
    return [*REPORT_HEADER], [(r["median_score"], r["language"], r["cluster_size"]) for r in sorted(rows, key=lambda r: r["rank"])]


def parsed(lines: list[str]) -> list[tuple]:
    return [(int(score), language, int(size)) for score, language, size in map(str.split, lines)]


def test_main_run_writes_report_summary_and_trace(spark, small_dir):
    config = config_for(spark, small_dir, k=3)
    out = tempfile.mkdtemp(prefix="run-")
    rows = clustering.cluster_vectors(vectorize_questions(read_posts(spark, small_dir), config), config, out).collect()
    header, lines = expected_report(rows)
    report = report_of(f"{out}/report", spark)
    assert report[:3] == header and parsed(report[3:]) == lines
    assert sorted(spark.read.parquet(f"{out}/summary").collect()) == sorted(rows)
    assert not spark.read.parquet(f"{out}/trace").isEmpty()


def test_study_writes_a_report_per_model_the_curve_and_the_chosen_k(spark, small_dir):
    config = config_for(spark, small_dir, k=3, k_values=(2, 3, 5))
    out = tempfile.mkdtemp(prefix="study-")
    vectors = vectorize_questions(read_posts(spark, small_dir), config)
    rows = clustering.clustering_study(vectors, config, out).collect()
    models = {(r["section"], r["k"]) for r in rows}
    chosen = spark.read.parquet(f"{out}/chosen_k").first()["k"]
    assert models == {("single", 3), ("sweep", 2), ("sweep", 3), ("sweep", 5), ("chosen", chosen)}
    for section, k in models:
        header, lines = expected_report([r for r in rows if (r["section"], r["k"]) == (section, k)])
        report = report_of(f"{out}/reports/section={section}/k={k}", spark)
        assert report[:3] == header and parsed(report[3:]) == lines
    curve = spark.read.parquet(f"{out}/sse_curve")
    assert [r["k"] for r in curve.orderBy("k").collect()] == [2, 3, 5]
    assert clustering.choose_k_signed(curve, config.elbow_ratio).first()["k"] == chosen
    assert not spark.read.parquet(f"{out}/trace_single").isEmpty()
