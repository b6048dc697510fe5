"""Parameter checks and the run-stopping checks of the main job."""

from __future__ import annotations

import pytest

from postclusters.config import ClusterConfig
from postclusters.operators import features, seeding
from postclusters.plans import jobs
from postclusters.sources.tables import config_for, read_posts


@pytest.mark.parametrize("changes", [{"lang_spread": 0}, {"k": 0}, {"max_iterations": 0},
                                     {"languages": ("Java", "Java")}])
def test_bad_parameters_are_rejected(changes):
    with pytest.raises(ValueError):
        ClusterConfig(**changes)


def test_report_cap_counts_from_k():
    assert ClusterConfig().report_cap(45) == 76
    assert ClusterConfig().report_cap(200) == 1


def test_expected_vector_count(spark, small_dir):
    actual = jobs.check_vector_count(spark, small_dir).first()["actual"]
    row = jobs.check_vector_count(spark, small_dir, expected=actual).first()
    assert (row["actual"], row["expected"], row["ok"]) == (actual, actual, True)
    with pytest.raises(ValueError):
        jobs.check_vector_count(spark, small_dir, expected=actual + 1)
    with pytest.raises(ValueError):
        jobs.cluster_postings(spark, small_dir, expected=1)


def test_every_language_required_when_asked(spark, small_dir):
    config = config_for(spark, small_dir).with_(require_all_languages=True, languages=ClusterConfig().languages + ("Go",))
    vectors = features.vectorize_questions(read_posts(spark, small_dir), config)
    with pytest.raises(ValueError):
        seeding.sample_seeds(vectors, config)
