"""Physical plans: no Python in the row path, answers reduced before the
join, filters and columns pushed into the scan, and a fit pass that neither
joins nor shuffles the points beyond its one aggregation."""

from __future__ import annotations

import tempfile

from postclusters.operators import features, kmeans, seeding, threads
from postclusters.plans import clustering, jobs
from postclusters.session import materialize
from postclusters.sources.tables import config_for, read_posts


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def test_high_score_has_no_python_and_no_collect(spark, small_dir):
    plan = plan_text(threads.question_high_score(read_posts(spark, small_dir)))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "collect_list" not in plan
    assert "partial_max" in plan


def test_vector_scan_prunes_and_pushes(spark, small_dir):
    config = config_for(spark, small_dir)
    vectors = features.vectorize_questions(read_posts(spark, small_dir), config)
    text = vectors._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(posting_type,2)" in text and "EqualTo(posting_type,1)" in text
    assert "ReadSchema: struct<posting_type:int,parent_id:bigint,score:int>" in text


def test_fit_pass_inlines_centroids(spark, small_dir):
    config = config_for(spark, small_dir)
    vectors = features.vectorize_questions(read_posts(spark, small_dir), config)
    points = materialize(features.collapse_vectors(vectors).repartition(4, "x", "y"))
    cents = jobs._stored(spark, small_dir, "k45")
    labelled = kmeans.assign_models(points.select("x", "y", "w"), [((45,), cents)], [("k", "int")], config)
    step = kmeans._cluster_sums(labelled, ["k", "cx", "cy"])
    plan = plan_text(step)
    assert "Join" not in plan
    assert plan.count("Exchange") == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_labels_are_looked_up_by_point_and_reports_label_once(spark, small_dir):
    config = config_for(spark, small_dir)
    vectors = features.vectorize_questions(read_posts(spark, small_dir), config)
    cents = jobs._stored(spark, small_dir, "k45")
    labelled = kmeans.assign_clusters(vectors, cents, config)
    plan = plan_text(labelled)
    assert "BroadcastHashJoin [x" in plan and "array_min" not in plan  # centroids were searched per distinct point
    in_place = kmeans.assign(vectors, cents, config).select(labelled.columns)
    assert sorted(labelled.collect()) == sorted(in_place.collect())
    points = features.weighted_points(vectors)
    reports = clustering.model_reports(points, [clustering.Model("a", 45, cents)], config)
    assert plan_text(reports).count("Scan ExistingRDD") == 1


def test_seeds_do_not_depend_on_how_vectors_are_dealt(spark, small_dir):
    config = config_for(spark, small_dir)
    vectors = features.vectorize_questions(read_posts(spark, small_dir), config)
    drawn = [sorted(seeding.sample_seeds(vectors.repartition(n), config, 5).collect()) for n in (1, 40)]
    assert drawn[0] == drawn[1]


def test_materialized_vectors_are_replaced_on_rerun(spark, small_dir):
    config = config_for(spark, small_dir)
    vectors = features.vectorize_questions(read_posts(spark, small_dir), config)
    out = tempfile.mkdtemp(prefix="vectors-") + "/table"
    first = features.materialize_vectors(vectors, config, out).count()
    again = features.materialize_vectors(vectors, config, out).count()
    assert first == again == vectors.count()
