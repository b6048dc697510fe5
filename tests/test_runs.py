"""Runs that were stopped go on where they stopped, and the reports that sweeps and refits write."""

from __future__ import annotations

import pytest

from postclusters.operators import features, kmeans, report
from postclusters.plans import jobs
from postclusters.runs import Run
from postclusters.sources import lines as dump
from tests.test_written_files import expected_report, parsed, report_of


def stopped(*_, **__):
    raise KeyboardInterrupt("stopped for the test")


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_main_run_resumes_after_ingest_and_within_the_fit(spark, small_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "run")
    run = lambda output, **more: jobs.cluster_postings(spark, small_dir, output=output, k=3, **more)
    passes = []
    real_pass = kmeans.pass_sums_sql
    monkeypatch.setattr(kmeans, "pass_sums_sql", lambda *a: passes.append(1) or real_pass(*a))
    whole = rows_of(run(str(tmp_path / "whole")))
    needed = len(passes)
    assert needed > 3

    with monkeypatch.context() as patch:  # stopped after ingest
        patch.setattr(features, "vectorize_questions", stopped)
        with pytest.raises(KeyboardInterrupt):
            run(out)
    monkeypatch.setattr(dump, "load_posts_table", stopped)  # from here on, lines must not be read in again
    passes.clear()
    with monkeypatch.context() as patch:  # stopped in the fit, after two passes
        patch.setattr(kmeans, "pass_sums_sql", lambda *a: stopped() if len(passes) == 2 else passes.append(1) or real_pass(*a))
        with pytest.raises(KeyboardInterrupt):
            run(out)
    monkeypatch.setattr(features, "vectorize_questions", stopped)
    passes.clear()
    assert rows_of(run(out)) == whole and len(passes) == needed - 2
    passes.clear()
    assert rows_of(run(out)) == whole and not passes  # a finished run is only read
    assert rows_of(run(out, eta=1e9)) != whole and len(passes) == 1  # another stop rule is another fit


def test_a_stage_runs_again_for_other_inputs_or_after_a_failure(spark, tmp_path):
    run, calls = Run(spark, str(tmp_path)), []
    first = run.stage("one", ("a", 1), calls.append)
    assert run.stage("one", ("a", 1), stopped) == first == calls[0]
    assert run.stage("one", ("a", 2), calls.append) != first and len(calls) == 2
    with pytest.raises(KeyboardInterrupt):
        run.stage("two", None, stopped)
    assert run.stage("two", None, calls.append) == calls[2]


def test_vectors_are_counted_while_they_are_stored(spark, small_dir, tmp_path):
    vectors = jobs.vectorize_questions(spark, small_dir)
    n = features.store_vectors(vectors, str(tmp_path / "a"))
    assert n == vectors.count() == spark.read.parquet(str(tmp_path / "a")).count()
    assert features.store_vectors(vectors, str(tmp_path / "b"), expected=n) == n
    with pytest.raises(ValueError, match="expected 1 vectors"):
        features.store_vectors(vectors, str(tmp_path / "c"), expected=1)
    assert features.store_vectors(vectors.where("y < 0"), str(tmp_path / "d")) == 0


def test_sweep_and_refit_write_their_reports(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "scratch_path", lambda _, name: str(tmp_path / name))
    monkeypatch.setattr(jobs, "config_for", lambda s, f, get=jobs.config_for: get(s, f).with_(k_values=(2, 3, 5)))
    sweep = jobs.sweep_k_reports(spark, small_dir).collect()
    assert {r["k"] for r in sweep} == {2, 3, 5}
    for k in (2, 3, 5):
        header, lines = expected_report([r for r in sweep if r["k"] == k])
        written = report_of(str(tmp_path / f"sweep_reports/reports/k={k}"), spark)
        assert written[:3] == header and parsed(written[3:]) == lines
    refit = jobs.refit_best_k(spark, small_dir).collect()
    header, lines = expected_report(refit)
    written = report_of(str(tmp_path / "refit_report/report"), spark)
    assert written[:3] == header == [*report.REPORT_HEADER] and parsed(written[3:]) == lines
    assert {r["k"] for r in refit} < {2, 3, 5}
