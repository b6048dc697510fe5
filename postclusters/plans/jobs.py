"""Table-level jobs: each reads the tables in one folder and returns a DataFrame.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
Parquet tables ``posts``, ``post_lines``, ``post_events``, ``languages`` and
``seed_centroids``. Jobs that must leave files behind (reports, quarantines,
written tables, fit state) write them to a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postclusters.config import ClusterConfig
from postclusters.operators import approx, features, float_model, kmeans, quality, report, seeding, threads
from postclusters.plans import clustering
from postclusters.runs import Run, files_version
from postclusters.session import scratch_path
from postclusters.sources import lines as dump
from postclusters.sources.tables import (
    config_for,
    read_centroid_set,
    read_post_lines,
    read_posts,
)

# Stored centroid sets used by the one-step and report jobs.
ONE_STEP_SET = "k3"
REPORT_SET = "k45"


def _vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, ClusterConfig]:
    config = config_for(spark, folder)
    return features.vectorize_questions(read_posts(spark, folder), config), config


def _line_vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, ClusterConfig, DataFrame]:
    """Vectors of the valid dump lines, with the ingested postings table written once."""
    config = config_for(spark, folder)
    out = scratch_path(spark, "ingest")
    postings, quarantine = dump.load_posts_table(read_post_lines(spark, folder), out)
    return features.vectorize_questions(postings, config), config, quarantine


def _stored(spark: SparkSession, folder: str, set_name: str) -> list[kmeans.Centroid]:
    return kmeans.collect_centroids(read_centroid_set(spark, folder, set_name))


# --- dump lines ------------------------------------------------------------

def parse_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed postings of the valid dump lines; the others go to a quarantine beside them."""
    return load_posts_table(spark, folder)


def validate_post_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Invalid dump lines with the first grammar rule each breaks, written to ``output`` and read back."""
    output = output or scratch_path(spark, "quarantine")
    rejected = dump.validate_post_lines(read_post_lines(spark, folder))
    rejected.write.mode("overwrite").parquet(output)
    return spark.read.schema(rejected.schema).parquet(output)


def load_posts_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ingest dump lines into a typed table and a quarantine under ``output``; the table as read back."""
    output = output or scratch_path(spark, "posts_table")
    postings, _ = dump.load_posts_table(read_post_lines(spark, folder), output)
    return postings


def export_posting_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Postings written back out as dump lines, read back from the text files."""
    return dump.export_posting_lines(read_posts(spark, folder), scratch_path(spark, "export"))


# --- postings quality ------------------------------------------------------

def posting_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per posting type: rows, distinct ids, NULL parents and tags, and the score range."""
    return quality.posting_profile(read_posts(spark, folder))


def dedupe_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id, written as a table and read back."""
    out = scratch_path(spark, "dedupe_posts")
    quality.dedupe_posts(read_posts(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def duplicate_question_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Question ids with two or more rows, with how many rows and distinct versions each has."""
    return quality.duplicate_question_ids(read_posts(spark, folder))


def orphan_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answer rows no question can take: no parent, or a parent without a question row."""
    return quality.orphan_answers(read_posts(spark, folder))


def unmatched_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Question tags naming no language exactly, and the language each folds to."""
    return quality.unmatched_tags(read_posts(spark, folder), config_for(spark, folder))


def answers_per_question(spark: SparkSession, folder: str) -> DataFrame:
    """Answer rows and distinct answers per question; 0 for unanswered ones."""
    return quality.answers_per_question(read_posts(spark, folder))


def top_answered_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten questions with the most answer rows, with their tags."""
    return quality.top_answered_questions(read_posts(spark, folder))


def unanswered_questions_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: questions tagged with it and how many have no answer."""
    return quality.unanswered_questions_by_language(read_posts(spark, folder), config_for(spark, folder))


def accepted_answer_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """For questions naming an accepted answer: whether it exists and whether it scored best."""
    return quality.accepted_answer_outcome(read_posts(spark, folder))


# --- threads and vectors ---------------------------------------------------

def select_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Question rows keyed by their id, repeats kept."""
    return threads.select_questions(read_posts(spark, folder))


def select_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answer rows keyed by the question they answer, repeats kept."""
    return threads.select_answers(read_posts(spark, folder))


def join_questions_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every question row paired with every answer row naming it as parent."""
    return threads.join_questions_answers(read_posts(spark, folder))


def group_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Each answered question with all its answers, sorted by id and score, in one row."""
    return threads.group_threads(read_posts(spark, folder))


def question_high_score(spark: SparkSession, folder: str) -> DataFrame:
    """Best answer score of each answered question, floored at 0, with its tag."""
    return threads.question_high_score(read_posts(spark, folder))


def encode_language(spark: SparkSession, folder: str) -> DataFrame:
    """Scored questions with the index of their language; unknown tags dropped."""
    config = config_for(spark, folder)
    scored = threads.question_high_score(read_posts(spark, folder))
    return features.encode_language(scored, config).select("question_id", "tag", "high_score", "lang_index")


def vectorize_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Integer points (language index times the spread, best answer score) of answered questions."""
    return _vectors(spark, folder)[0]


def check_vector_count(spark: SparkSession, folder: str, expected: int | None = None) -> DataFrame:
    """The vector count against an expected one; a set and different count fails the job."""
    vectors, _ = _vectors(spark, folder)
    features.require_vector_count(vectors, expected)
    return features.check_vector_count(vectors, expected)


def collapse_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct points with their multiplicities, the weighted form a fit runs on."""
    return features.collapse_vectors(_vectors(spark, folder)[0])


def materialize_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors written as a table split by language, replaced on every run."""
    vectors, config = _vectors(spark, folder)
    return features.materialize_vectors(vectors, config, scratch_path(spark, "vectors"))


def language_high_score_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: vectors and the sum, maximum and zero count of best scores."""
    vectors, config = _vectors(spark, folder)
    return quality.language_high_score_rollup(vectors, config)


def high_score_histogram_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors per language and power-of-two score bucket."""
    vectors, config = _vectors(spark, folder)
    return quality.high_score_histogram_by_language(vectors, config)


# --- seeding ---------------------------------------------------------------

def sample_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """K = 45 starting centroids per language in hash order."""
    vectors, config = _vectors(spark, folder)
    return seeding.sample_seeds(vectors, config)


def sample_seeds_with_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds of the languages with fewer than K vectors, drawn with replacement."""
    vectors, config = _vectors(spark, folder)
    return seeding.sample_seeds_with_replacement(vectors, config)


# --- stored centroid sets --------------------------------------------------

def assign_clusters(spark: SparkSession, folder: str, set_name: str = ONE_STEP_SET) -> DataFrame:
    """Every vector with its nearest centroid of a stored set and the squared distance."""
    vectors, config = _vectors(spark, folder)
    return kmeans.assign_clusters(vectors, _stored(spark, folder, set_name), config).select(
        "question_id", "x", "y", "centroid_id", "cx", "cy", "d2"
    )


def _stored_points(spark: SparkSession, folder: str, set_name: str):
    vectors, config = _vectors(spark, folder)
    points = features.weighted_points(vectors)
    return points, _stored(spark, folder, set_name), config


def update_centroids(spark: SparkSession, folder: str, set_name: str = ONE_STEP_SET) -> DataFrame:
    """One k-means step from a stored set: each centroid's new value and cluster size."""
    points, cents, config = _stored_points(spark, folder, set_name)
    return kmeans.update_centroids(points, cents, config)


def centroid_shift(spark: SparkSession, folder: str, set_name: str = ONE_STEP_SET) -> DataFrame:
    """The summed squared move of one step from a stored set, and whether it converges."""
    points, cents, config = _stored_points(spark, folder, set_name)
    return kmeans.centroid_shift(kmeans.update_centroids(points, cents, config), config.eta)


def clustering_sse(spark: SparkSession, folder: str, set_name: str = ONE_STEP_SET) -> DataFrame:
    """Summed squared distance of the vectors to their nearest centroid of a stored set."""
    points, cents, config = _stored_points(spark, folder, set_name)
    return kmeans.clustering_sse(points, cents, config)


def _stored_labelled(spark: SparkSession, folder: str, set_name: str):
    points, cents, config = _stored_points(spark, folder, set_name)
    return report.labelled_points(points, cents, config), config


def cluster_sizes(spark: SparkSession, folder: str, set_name: str = REPORT_SET) -> DataFrame:
    """Vectors in each non-empty cluster of a stored centroid set."""
    labelled, _ = _stored_labelled(spark, folder, set_name)
    return report.cluster_sizes(labelled)


def cluster_dominant_language(spark: SparkSession, folder: str, set_name: str = REPORT_SET) -> DataFrame:
    """Each cluster's most frequent language and its floored share."""
    labelled, config = _stored_labelled(spark, folder, set_name)
    return report.cluster_dominant_language(labelled, config)


def cluster_median_score(spark: SparkSession, folder: str, set_name: str = REPORT_SET) -> DataFrame:
    """Exact median best score of each cluster."""
    labelled, _ = _stored_labelled(spark, folder, set_name)
    return report.cluster_median_score(labelled)


def cluster_summary(spark: SparkSession, folder: str, set_name: str = REPORT_SET) -> DataFrame:
    """One ranked row per cluster of a stored set: language, share, size and median."""
    labelled, config = _stored_labelled(spark, folder, set_name)
    return report.cluster_summary(labelled, config)


def cluster_score_profile(spark: SparkSession, folder: str, set_name: str = REPORT_SET) -> DataFrame:
    """Per cluster: size, minimum, maximum and mean score, and summed squared distance."""
    labelled, _ = _stored_labelled(spark, folder, set_name)
    return report.cluster_score_profile(labelled)


def sse_by_language(spark: SparkSession, folder: str, set_name: str = REPORT_SET) -> DataFrame:
    """Vectors and summed squared distance per language against a stored set."""
    labelled, config = _stored_labelled(spark, folder, set_name)
    return report.sse_by_language(labelled, config)


def language_cluster_spread(spark: SparkSession, folder: str, set_name: str = REPORT_SET) -> DataFrame:
    """How each language's questions spread over the clusters of a stored centroid set."""
    labelled, config = _stored_labelled(spark, folder, set_name)
    return report.language_cluster_spread(labelled, config)


def write_cluster_report(spark: SparkSession, folder: str, set_name: str = REPORT_SET) -> DataFrame:
    """The fixed-width report of a stored set's clusters, written beside its summary table."""
    labelled, config = _stored_labelled(spark, folder, set_name)
    summary = report.cluster_summary(labelled, config)
    return report.write_cluster_report(summary, scratch_path(spark, "report"))


# --- fits ------------------------------------------------------------------

def fit_kmeans(spark: SparkSession, folder: str, state_dir: str | None = None, **parameters) -> DataFrame:
    """Final centroids of a fit from hash seeds, K = 45 unless ``parameters`` of the config say otherwise.

    Finished passes are kept under ``state_dir``, where a rerun after a stop
    takes them up again, and the whole trace in its ``history`` folder.
    """
    vectors, config = _vectors(spark, folder)
    config = config.with_(**parameters)
    state = state_dir or scratch_path(spark, "fit_state")
    _, result = clustering.fit_vectors(vectors, config, [config.k], state_dir=f"{state}/passes")
    kmeans.history_frame(spark, result).drop("k").write.mode("overwrite").parquet(f"{state}/history")
    return kmeans.centroids_frame(spark, result.centroids(config.k))


def kmeans_history(spark: SparkSession, folder: str) -> DataFrame:
    """Trace of the K = 45 fit: every centroid's move on every pass, the total and the stop reason."""
    vectors, config = _vectors(spark, folder)
    _, result = clustering.fit_vectors(vectors, config, [config.k])
    return kmeans.history_frame(spark, result).drop("k")


def fit_kmeans_warm_start(spark: SparkSession, folder: str, set_name: str = REPORT_SET) -> DataFrame:
    """A fit continued from a stored centroid set under the usual pass and stop rules."""
    vectors, config = _vectors(spark, folder)
    points = features.weighted_points(vectors)
    result = kmeans.fit_kmeans(points, _stored(spark, folder, set_name), config)
    return kmeans.centroids_frame(spark, result.centroids(config.k))


def fit_many_k(spark: SparkSession, folder: str, state_dir: str | None = None, **parameters) -> DataFrame:
    """Final centroids of every candidate K, fitted together.

    Finished passes are kept under ``state_dir``, where a rerun after a stop
    takes them up again; ``parameters`` are those of the config.
    """
    vectors, config = _vectors(spark, folder)
    config = config.with_(**parameters)
    state = state_dir or scratch_path(spark, "fit_many_state")
    _, result = clustering.fit_vectors(vectors, config, config.k_values, state_dir=state)
    rows = [(k, cid, cx, cy) for k in config.k_values for cid, cx, cy in result.centroids(k)]
    return spark.createDataFrame(rows, "k int, centroid_id long, cx long, cy long")


def fit_best_of_seeds(spark: SparkSession, folder: str, draws: Sequence[int] = range(10), output: str | None = None,
                      **parameters) -> DataFrame:
    """K = 45 fitted from ten seed draws; the one with the smallest error is chosen and its model written."""
    vectors, config = _vectors(spark, folder)
    output = output or scratch_path(spark, "best_of_seeds")
    return clustering.best_of_seeds(vectors, config.with_(**parameters), draws, output)


def fit_summary_by_k(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate K: passes, final shift, SSE, distinct centroids and why it stopped."""
    vectors, config = _vectors(spark, folder)
    points, result = clustering.fit_vectors(vectors, config, config.k_values)
    return clustering.fit_summary(points, result, config, config.k_values)


def sse_curve(spark: SparkSession, folder: str) -> DataFrame:
    """SSE of each candidate K's full fit."""
    vectors, config = _vectors(spark, folder)
    points, result = clustering.fit_vectors(vectors, config, config.k_values)
    return clustering.sse_curve_of(points, result, config, config.k_values)


def choose_k(spark: SparkSession, folder: str) -> DataFrame:
    """K chosen by the elbow rule on signed SSE differences."""
    vectors, config = _vectors(spark, folder)
    points, result = clustering.fit_vectors(vectors, config, config.k_values)
    curve = clustering.sse_curve_of(points, result, config, config.k_values)
    return clustering.choose_k_signed(curve, config.elbow_ratio)


def choose_k_drop_rule(spark: SparkSession, folder: str) -> DataFrame:
    """K chosen at the first SSE drop below a tenth of the largest drop."""
    vectors, config = _vectors(spark, folder)
    points, result = clustering.fit_vectors(vectors, config, config.k_values)
    curve = clustering.sse_curve_of(points, result, config, config.k_values)
    return clustering.choose_k_drop(curve, config.elbow_ratio)


def refit_best_k(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen K refitted under the report cap, with its report written."""
    vectors, config = _vectors(spark, folder)
    points, result = clustering.fit_vectors(vectors, config, config.k_values)
    curve = clustering.sse_curve_of(points, result, config, config.k_values)
    k = int(clustering.choose_k_signed(curve, config.elbow_ratio).first()["k"])
    summary = clustering.summarize(points, result.centroids_at(k, config.report_cap(k)), config, k)
    report.write_cluster_report(summary, scratch_path(spark, "refit_report"))
    return summary.select(F.lit(k).alias("k"), *report.SUMMARY_COLUMNS)


def sweep_k_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate K fitted under the report cap ``121 − K``, with SSE and summary; one report per K written."""
    vectors, config = _vectors(spark, folder)
    points, result = clustering.fit_vectors(vectors, config, config.k_values)
    models = [clustering.Model("sweep", k, result.centroids_at(k, config.report_cap(k))) for k in config.k_values]
    reports = clustering.model_reports(points, models, config).drop("section")
    out = scratch_path(spark, "sweep_reports")
    reports.write.mode("overwrite").partitionBy("k").parquet(f"{out}/summaries")
    written = spark.read.parquet(f"{out}/summaries").select("k", *report.SUMMARY_COLUMNS, "sse")
    report.write_cluster_reports(written, [("k", "int")], [(k,) for k in config.k_values], f"{out}/reports")
    return written


def question_cluster_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its nearest final centroid of the default fit."""
    vectors, config = _vectors(spark, folder)
    points, result = clustering.fit_vectors(vectors, config, [config.k])
    labelled = kmeans.assign_clusters(vectors, result.centroids(config.k), config, points)
    return features.with_language(labelled, config).select(
        "question_id", "language", F.col("y").alias("high_score"), "centroid_id", "cx", "cy", "d2"
    )


# --- whole runs ------------------------------------------------------------

def cluster_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The main job on the typed postings table, K = 45; report and summary written."""
    vectors, config = _vectors(spark, folder)
    return clustering.cluster_vectors(vectors, config, output=scratch_path(spark, "cluster_posts"))


def cluster_postings(spark: SparkSession, folder: str, expected: int | None = None, output: str | None = None,
                     **parameters) -> DataFrame:
    """The main job from dump lines: ingest with quarantine, vectors, K = 45 fit and report.

    A later call with the same ``output`` goes on where this one stopped: with
    the stages that are finished and, within the fit, with the passes that are.
    Changed lines or parameters start the stages anew that depend on them.
    """
    config = config_for(spark, folder).with_(**parameters)
    run = Run(spark, output or scratch_path(spark, "cluster_postings"))
    lines = read_post_lines(spark, folder)
    postings = run.stage("postings", files_version(lines), lambda out: dump.load_posts_table(lines, out))
    vectors = run.stage("vectors", (postings, config.languages, config.lang_spread, expected), lambda out: features.store_vectors(
        features.vectorize_questions(dump.read_loaded_postings(spark, postings), config), out, expected))
    report_dir = run.stage("report", (vectors, config), lambda out: clustering.cluster_vectors(
        spark.read.parquet(vectors), config, output=out, state_dir=f"{run.path}/passes"))
    return spark.read.parquet(f"{report_dir}/summary")


def cluster_dump_folder(spark: SparkSession, path: str, config: ClusterConfig = ClusterConfig(),
                        output: str | None = None) -> DataFrame:
    """From a folder of dump files to the ranked cluster report.

    ``config`` holds the languages, spread, K, stop threshold and pass cap. The
    typed postings, the quarantine of invalid lines with their file and line
    number, and the fixed-width report are written under ``output``.
    """
    output = output or scratch_path(spark, "cluster_dump_folder")
    postings, _ = dump.load_posts_table(dump.scan_posting_lines(spark, path), f"{output}/postings")
    return clustering.cluster_vectors(features.vectorize_questions(postings, config), config, output=f"{output}/clusters")


def clustering_study(spark: SparkSession, folder: str, expected: int | None = None) -> DataFrame:
    """The whole study from dump lines, every report and side output written."""
    vectors, config, _ = _line_vectors(spark, folder)
    config = config.with_(expected_vectors=expected)
    return clustering.clustering_study(vectors, config, output=scratch_path(spark, "study"))


# --- approximate statistics and general models -----------------------------

def approx_answered_questions_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct answered questions per language."""
    vectors, config = _vectors(spark, folder)
    return approx.approx_answered_questions_by_language(vectors, config)


def approx_high_score_quantiles_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: exact count and approximate 50th, 90th and 99th percentile scores."""
    vectors, config = _vectors(spark, folder)
    return approx.approx_high_score_quantiles_by_language(vectors, config)


def approx_cluster_median_score(spark: SparkSession, folder: str, set_name: str = REPORT_SET) -> DataFrame:
    """Per cluster of a stored set: exact size and an approximate median score."""
    vectors, config = _vectors(spark, folder)
    return approx.approx_cluster_median_score(vectors, _stored(spark, folder, set_name), config)


def approx_top_answered_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Threads holding at least 1 % of all answers, counted exactly."""
    return approx.approx_top_answered_questions(read_posts(spark, folder))


def sampled_sse_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """SSE of every stored centroid set estimated from a 10 % sample of the vectors."""
    vectors, config = _vectors(spark, folder)
    sets = {name: _stored(spark, folder, name) for name in (ONE_STEP_SET, REPORT_SET)}
    return approx.sampled_sse_estimate(vectors, sets, config)


def kmeans_float_model(spark: SparkSession, folder: str) -> DataFrame:
    """A standard floating-point k-means model of the question points (MLlib, k-means|| seeding)."""
    vectors, config = _vectors(spark, folder)
    return float_model.fit_float_kmeans(features.collapse_vectors(vectors), k=config.k, seed=config.seed)
