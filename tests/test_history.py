"""Medians and weekly states against plain versions, on made-up events."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

from postclusters.sources.tables import EVENT_SCHEMA
from postclusters.streaming.history import first_answer_delay_by_language, question_states, weekly_language_trend

MONDAY = dt.datetime(2024, 1, 1)
WEEK = dt.timedelta(weeks=1)


def event(eid, after, ptype, pid, parent=None, score=0, tag=None):
    return (eid, MONDAY + after, MONDAY + after, ptype, pid, None, parent, score, tag)


def test_median_delay_of_many_answers_is_exact(spark):
    """Enough distinct delays that the estimated quantiles around the median are no longer exact."""
    rng = random.Random(1)
    delays = [rng.randint(-10**6, 10**9) for _ in range(120_000)]
    rows = []
    for i, delay in enumerate(delays):
        rows.append(event(2 * i, WEEK, 1, 2 * i, tag="Java"))
        rows.append(event(2 * i + 1, WEEK + dt.timedelta(microseconds=delay), 2, 2 * i + 1, parent=2 * i))
    rows.append(event(-1, WEEK, 1, -1, tag="Python"))
    found = first_answer_delay_by_language(spark.createDataFrame(rows, EVENT_SCHEMA), ("Java", "Python")).collect()
    got = {r["language"]: (r["questions"], r["answered"], r["median_seconds"]) for r in found}
    assert got["Python"] == (1, 0, None)
    assert got["Java"][:2] == (120_000, 120_000) and abs(got["Java"][2] - median(delays) / 1e6) < 1e-6


def test_weekly_trend_matches_a_snapshot_per_week(spark):
    """Questions change language or become answers; answers change score, thread and kind."""
    rng = random.Random(2)
    rows = [event(i, rng.random() * 9 * WEEK, rng.choice([1, 2, 2, 3]), rng.randint(1, 60), rng.choice([None, *range(1, 30)]),
                  rng.randint(-3, 9), rng.choice(["Java", "Python", "java", None])) for i in range(500)]
    expected = set()
    for week in range(1, 10):
        current = {}
        for r in sorted(rows, key=lambda r: (r[1], r[0])):
            if r[1] < MONDAY + week * WEEK:
                current[r[4]] = r
        best = {}
        for r in current.values():
            if r[3] == 2 and r[6] is not None:
                best[r[6]] = max(best.get(r[6], 0), r[7])
        for language in ("Java", "Python"):
            asked = [pid for pid, r in current.items() if r[3] == 1 and r[8] == language]
            scores = [best[pid] for pid in asked if pid in best]
            if asked:
                expected.add((MONDAY + week * WEEK, language, len(asked), len(scores), int(median(scores)) if scores else None))
    found = weekly_language_trend(spark.createDataFrame(rows + rows[:50], EVENT_SCHEMA), ("Java", "Python")).collect()
    assert {(r[0].replace(tzinfo=None), *r[1:]) for r in found} == expected and len(found) == len(expected)


def test_a_question_has_a_state_per_change_not_per_week(spark):
    rows = [event(1, 0 * WEEK, 1, 1, tag="Java"), event(2, 1 * WEEK, 2, 2, parent=1, score=5),
            event(3, 500 * WEEK, 1, 3, tag="Java")]
    assert question_states(spark.createDataFrame(rows, EVENT_SCHEMA), ("Java",)).count() == 3
