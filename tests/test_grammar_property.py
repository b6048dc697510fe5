"""The line grammar against a plain-Python reading of the same rules, on
random lines built from the characters that matter."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postclusters.sources import lines as dump

INT = re.compile(r"[+-]?[0-9]+")


def plain_int(text: str | None, bits: int) -> int | None:
    if text is None or not INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def plain_reason(line: str) -> str | None:
    f = line.split(",")
    if len(f) < 5:
        return "too_few_fields"
    if plain_int(f[0], 32) is None:
        return "bad_posting_type"
    if plain_int(f[1], 64) is None:
        return "bad_id"
    if f[2] != "" and plain_int(f[2], 64) is None:
        return "bad_accepted_answer_id"
    if f[3] != "" and plain_int(f[3], 64) is None:
        return "bad_parent_id"
    if plain_int(f[4], 32) is None:
        return "bad_score"
    return None


def plain_posting(line: str):
    f = line.split(",")
    tag = f[5] if len(f) > 5 and f[5] != "" else None
    return (plain_int(f[0], 32), plain_int(f[1], 64), plain_int(f[2], 64) if f[2] else None,
            plain_int(f[3], 64) if f[3] else None, plain_int(f[4], 32), tag)


# Fields mixing digits, signs and the characters that break them; some
# numbers overflow on purpose.
field = st.one_of(
    st.text(alphabet="0123456789", min_size=1, max_size=4),
    st.sampled_from(["", "-1", "+7", "2147483647", "2147483648", "-2147483649", "9223372036854775808",
                     "007", " 1", "1 ", "1.5", "x", "NULL", "-", "\r", "1\r", "﻿1", "Java", "C#"]),
)
line = st.lists(field, min_size=0, max_size=8).map(",".join)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=50, max_size=300))
def test_grammar_matches_plain_reading(spark, values):
    rows = [(v, "f.csv", i + 1) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value string, source_file string, line_no long")
    got = {r["line_no"]: r for r in dump.classify_lines(df).collect()}
    for value, _, n in rows:
        reason = plain_reason(value)
        assert got[n]["reason"] == reason, value
        if reason is None:
            r = got[n]
            assert (r["posting_type"], r["id"], r["accepted_answer_id"], r["parent_id"], r["score"], r["tag"]) \
                == plain_posting(value), value
