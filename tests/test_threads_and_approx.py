"""Thread nesting against a plain-Python grouping, and the error bounds of
the approximate statistics."""

from __future__ import annotations

import math

import pytest

from postclusters.operators import threads
from postclusters.plans import jobs
from postclusters.sources.tables import read_posts
from tests.conftest import duck_for


def test_group_threads_matches_plain_grouping(spark, odd_dir):
    con = duck_for(odd_dir)
    posts = con.execute("select posting_type, id, accepted_answer_id, parent_id, score, tag from posts").fetchall()
    questions = {}
    for p in posts:
        if p[0] == 1:
            key = tuple((v is not None, v) for v in p[2:])
            if p[1] not in questions or key < questions[p[1]][0]:
                questions[p[1]] = (key, p)
    answers = {}
    for p in posts:
        if p[0] == 2 and p[3] is not None:
            answers.setdefault(p[3], []).append(p)
    expected = {qid: (questions[qid][1], sorted(a, key=lambda r: (r[1], r[4])))
                for qid, a in answers.items() if qid in questions}
    got = {}
    for r in jobs.group_threads(spark, odd_dir).collect():
        got[r["question_id"]] = (tuple(r["question"]), [tuple(a) for a in r["answers"]])
    assert set(got) == set(expected)
    for qid, (question, answer_rows) in got.items():
        assert question == expected[qid][0]
        assert [(a[1], a[4]) for a in answer_rows] == [(a[1], a[4]) for a in expected[qid][1]]
        assert sorted(answer_rows, key=repr) == sorted(expected[qid][1], key=repr)


@pytest.mark.parametrize("most", [7, 10_000])
def test_chunks_rebuild_every_thread(spark, odd_dir, most):
    posts = read_posts(spark, odd_dir)
    rebuilt: dict = {}
    seen = set()
    for r in threads.thread_chunks(posts, most).collect():
        assert 0 < len(r["answers"]) <= most and (r["question_id"], r["chunk"]) not in seen
        assert [(a["id"], a["score"]) for a in r["answers"]] == sorted((a["id"], a["score"]) for a in r["answers"])
        seen.add((r["question_id"], r["chunk"]))
        rebuilt.setdefault(r["question_id"], []).extend(map(tuple, r["answers"]))
    for r in threads.group_threads(posts).collect():
        assert sorted(rebuilt[r["question_id"]], key=repr) == sorted(map(tuple, r["answers"]), key=repr)
    assert max(map(len, rebuilt.values())) > 7


def ranks_ok(values: list[int], answer: int, q: float) -> bool:
    """Whether ``answer`` occupies a position within 1 % of n of ceil(q n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(ordered) if v == answer]
    return any(abs(p - target) <= 0.01 * n for p in positions)


def test_approx_heavy_hitters(spark, medium_dir):
    con = duck_for(medium_dir)
    counts = dict(con.execute(
        "select parent_id, count(*) from posts where posting_type = 2 and parent_id is not null group by 1"
    ).fetchall())
    total = sum(counts.values())
    got = {r["question_id"]: r["n_answers"] for r in jobs.approx_top_answered_questions(spark, medium_dir).collect()}
    for qid, n in counts.items():
        if n >= 0.01 * total:
            assert qid in got
    for qid, n in got.items():
        assert counts[qid] >= 0.005 * total
        assert abs(n - counts[qid]) <= 0.001 * total


@pytest.mark.parametrize("name", ["sampled_sse_estimate", "kmeans_float_model"])
def test_models_run_over_whole_tables(spark, small_dir, name):
    rows = getattr(jobs, name)(spark, small_dir).collect()
    assert rows


def test_heavy_hitters_at_the_threshold(spark):
    from postclusters.operators.approx import approx_top_answered_questions

    # Made up: of 1,000 answers, thread 1 has 10 (one percent), thread 2 has 9, the others one each.
    parents = [1] * 10 + [2] * 9 + list(range(3, 984))
    posts = spark.createDataFrame([(2, 10_000 + i, None, p, 0, None) for i, p in enumerate(parents)],
                                  "posting_type int, id long, accepted_answer_id long, parent_id long, score int, tag string")
    assert [tuple(r) for r in approx_top_answered_questions(posts).collect()] == [(1, 10)]
