"""The Merkle manifest against a plain recursive version, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from postclusters.llm import manifest
from postclusters.llm.manifest import row_digest, verify

SCHEMA = "doc_id long, lang string, text string, digest string, place string"


def joined(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grown(digests: list[str]) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([joined(levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def plain(rows: list[tuple], digest, current) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(row), current(row)))
    trees = {name: grown([leaf for _, _, leaf, _ in sorted(group)]) for name, group in groups.items()}
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    top = grown([trees[name][-1][0] for name in names])
    out = []
    for name, group in groups.items():
        for i, (known, id_, leaf, now) in enumerate(sorted(group)):
            siblings = []
            for levels, at in ((trees[name], i), (top, names.index(name))):
                for level in levels[:-1]:
                    run = level[at // 2 * 2 : at // 2 * 2 + 2]
                    now = joined([*run[: at % 2], now, *run[at % 2 + 1 :]])
                    siblings += run[: at % 2] + run[at % 2 + 1 :]
                    at //= 2
            out.append((id_ if known else None, leaf, "".join(siblings), trees[name][-1][0], top[-1][0], now))
    return sorted(out, key=repr)


def value(x) -> str:
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_matches_a_plain_one(spark, levels):
    """Blocks of several sizes, null and repeated ids, groups of one row, and a group with most rows."""
    rows = [(i * 3 % 101, ["a", "a", "a", "b", "é", ""][i % 6], f"text {i} é" * (i % 5), "x", "y") for i in range(150)]
    rows += [(7, None, None, "x", "y"), (None, "a", "no id", None, None), (3, "alone", "", "x", "y"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = F.when(F.col("doc_id") % 4 == 0, F.lit("changed")).otherwise(F.col("text"))
    found = verify(docs, row_digest(F.col("doc_id"), F.col("text")), row_digest(F.col("doc_id"), changed), most=levels)
    digest = lambda r: joined([value(r[0]), value(r[2])])
    current = lambda r: digest((r[0], r[1], "changed")) if r[0] is not None and r[0] % 4 == 0 else digest(r)
    found = sorted(map(tuple, found.collect()), key=repr)
    assert found == plain(rows, digest, current)
    assert {r[0] for r in found if r[4] != r[5]} == {r[0] for r in rows if r[0] is not None and r[0] % 4 == 0}


def test_a_parent_resumes_the_state_before_the_changed_child():
    children = [joined([str(i)]) for i in range(3)]
    parent = manifest.Parent(children)
    assert parent.digest == joined(children)
    assert [parent.fold(i, "new") for i in range(3)] == [
        joined([*children[:i], "new", *children[i + 1 :]]) for i in range(3)]


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "t", "", "")], SCHEMA)
    digest = row_digest(F.col("text"))
    row = verify(docs, digest, digest).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == joined(["1:t"]) and row["siblings"] == ""
    assert verify(docs.limit(0), digest, digest).count() == 0
