"""Dump lines: the grammar, the quarantine, the vectors they lead to, and
exact line numbers when files are split across tasks."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from postclusters.config import ClusterConfig
from postclusters.operators.features import vectorize_questions
from postclusters.sources import lines as dump


def lines_df(spark, values, source="f.csv"):
    return spark.createDataFrame([(v, source, i + 1) for i, v in enumerate(values)],
                                 "value string, source_file string, line_no long")


# Hand-written postings covering the job's rules; the expected vectors are
# worked out from those rules.
CASES = [
    "1,10,11,,50,Java", "2,11,,10,3,", "2,12,,10,7,",          # best answer beats accepted and own score
    "1,20,,,1,Python", "2,21,,20,-4,",                          # floored at 0
    "1,30,,,9,Scala",                                           # unanswered
    "1,40,,,0,java", "2,41,,40,8,",                             # wrong case
    "1,50,,,0", "2,51,,50,2,",                                  # five fields, no tag
    "2,61,,60,99,",                                             # orphan
    "3,70,,,0,Java",                                            # other posting type
    "1,80,,,2,JavaScript,CSS", "2,81,,80,6,",                   # seventh field ignored
]


def test_small_postings_to_vectors(spark):
    postings = dump.parse_postings(lines_df(spark, CASES))
    assert postings.count() == 14
    vectors = vectorize_questions(postings, ClusterConfig())
    got = sorted((r["question_id"], r["x"], r["y"]) for r in vectors.collect())
    assert got == [(10, 50_000, 7), (20, 150_000, 0), (80, 0, 6)]


def test_quarantine_reasons(spark):
    bad = {
        "": "too_few_fields",
        "   ": "too_few_fields",
        "1,2,,": "too_few_fields",
        "PostTypeId,Id,AcceptedAnswerId,ParentId,Score,Tags": "bad_posting_type",
        "1,x,,,0,Java": "bad_id",
        "1, 2,,,0,Java": "bad_id",
        "﻿1,2,,,0,Java": "bad_posting_type",
        "1,123456789012345678901,,,0,Java": "bad_id",
        "1,2,NULL,,0,Java": "bad_accepted_answer_id",
        "2,3,,- ,0,": "bad_parent_id",
        "1,2,,,2147483648,Java": "bad_score",
        "1,2,,,,Java": "bad_score",
        "1,2,,,1.5,Java": "bad_score",
        "2,3,,2,4\r": "bad_score",
    }
    good = ["1,2,,,0,Java\r", "1,2,,,-2147483648", "+1,-5,,,+3,", "7,9,,,0,Go"]
    lines = lines_df(spark, list(bad) + good)
    rejected = {r["value"]: r["reason"] for r in dump.validate_post_lines(lines).collect()}
    assert rejected == bad
    assert set(rejected.values()) == set(dump.LINE_REASONS)
    parsed = dump.parse_postings(lines).collect()
    assert len(parsed) == len(good)
    crlf = [r for r in parsed if r["tag"] == "Java\r"]
    assert len(crlf) == 1
    assert [r for r in parsed if r["posting_type"] == 1 and r["id"] == -5][0]["score"] == 3


def test_scan_numbers_lines_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="dump-")
    # Made-up dump files: a header, a blank line, a CRLF line and a byte-order mark mid-file.
    files = {
        "a.csv": ["PostTypeId,Id", "1,1,,,0,Java"] + [f"2,{i},,1,{i % 7}," for i in range(2, 4000)]
                 + ["", "1,9,,,0,Java\r", "﻿1,10,,,0,Java"],
        "b.csv": [f"1,{i},,,1,PHP" for i in range(5000)],
    }
    for name, rows in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(rows) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scanned = dump.scan_posting_lines(spark, folder)
        assert scanned.rdd.getNumPartitions() > 2
        got = sorted((r["source_file"], r["line_no"], r["value"]) for r in scanned.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = sorted((name, i + 1, v) for name, rows in files.items() for i, v in enumerate(rows))
    assert got == expected


def test_export_round_trip(spark):
    postings = dump.parse_postings(lines_df(spark, CASES)).select(*dump.POSTING_COLUMNS)
    out = tempfile.mkdtemp(prefix="export-") + "/lines"
    exported = dump.export_posting_lines(postings, out)
    back = dump.parse_postings(exported.select(
        "value", exported["value"].substr(1, 0).alias("source_file"), exported["value"].substr(1, 0).cast("long").alias("line_no")
    )).select(*dump.POSTING_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, postings.collect()), key=repr)


def test_export_sets_tags_with_a_line_feed_aside(spark):
    # Made-up tags: a line feed can't stand in a line of a dump.
    postings = spark.createDataFrame([(1, 7, None, None, 0, "Ja\nva"), (1, 8, None, None, 0, None)],
                                     ", ".join(f"{c} {t}" for c, t in zip(dump.POSTING_COLUMNS, (
                                         "int", "long", "long", "long", "int", "string"))))
    out = tempfile.mkdtemp(prefix="export-") + "/dump"
    assert sorted(r["value"] for r in dump.export_posting_lines(postings, out).collect()) == ["1,7,,,0,Ja\nva", "1,8,,,0,"]
    assert [r["value"] for r in spark.read.text(f"{out}/lines").collect()] == ["1,8,,,0,"]
    assert [r["id"] for r in spark.read.parquet(f"{out}/set_aside").collect()] == [7]


def test_load_is_idempotent(spark):
    out = tempfile.mkdtemp(prefix="load-") + "/table"
    lines = lines_df(spark, CASES + ["", "1,x,,,0,Java"])
    first, _ = dump.load_posts_table(lines, out)
    n = first.count()
    again, quarantine = dump.load_posts_table(lines, out)
    assert again.count() == n == 14
    assert quarantine.count() == 2


def test_mark_at_the_start_of_a_file_is_kept(spark, tmp_path):
    # Made up: one file begins with a byte-order mark, one does not; one lacks its last line feed.
    (tmp_path / "marked.csv").write_bytes("\ufeff1,1,,,0,Java\n1,2,,,0,Java\n".encode())
    (tmp_path / "plain.csv").write_bytes(b"1,3,,,0,Java\n1,4,,,0,Java")
    rows = {(r["source_file"], r["line_no"]): r["value"] for r in dump.scan_posting_lines(spark, str(tmp_path)).collect()}
    assert rows == {("marked.csv", 1): "\ufeff1,1,,,0,Java", ("marked.csv", 2): "1,2,,,0,Java",
                    ("plain.csv", 1): "1,3,,,0,Java", ("plain.csv", 2): "1,4,,,0,Java"}


def test_compressed_files_are_read_as_they_are(spark, tmp_path):
    # Made up: small files, which compression makes longer, and a large one, which it makes shorter.
    lines = {f"{n}.csv.gz": [f"1,{i},,,0,Java" for i in range(n)] for n in (1, 2, 500)}
    for name, rows in lines.items():
        (tmp_path / name).write_bytes(gzip.compress("\n".join(rows).encode()))
    found = sorted((r["source_file"], r["line_no"], r["value"]) for r in dump.scan_posting_lines(spark, str(tmp_path)).collect())
    assert found == sorted((name, i + 1, v) for name, rows in lines.items() for i, v in enumerate(rows))


def test_scanned_lines_are_not_shuffled(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("1,1,,,0,Java\n" * 100)
    found = dump.scan_posting_lines(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    monkeypatch.setattr(dump, "BROADCAST_SPLITS", 0)  # more splits than may be sent to every task
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = dump.scan_posting_lines(spark, str(tmp_path))
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
        assert sorted(joined.collect()) == sorted(found.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_changed_split_size_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,1,,,0,Java\n" * 10_000)
    found = dump.scan_posting_lines(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        with pytest.raises(Exception, match="split size changed"):
            found.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_no_lines_give_an_empty_table(spark, tmp_path):
    lines = spark.createDataFrame([], "value string, source_file string, line_no long")
    postings, quarantine = dump.load_posts_table(lines, str(tmp_path / "posts"))
    assert postings.count() == quarantine.count() == 0


def test_rejected_lines_are_written(spark, small_dir, tmp_path):
    from postclusters.plans import jobs

    returned = jobs.validate_post_lines(spark, small_dir, str(tmp_path / "quarantine"))
    assert returned.count() == spark.read.parquet(str(tmp_path / "quarantine")).count() > 0


def test_dump_folder_to_report(spark, tmp_path):
    from postclusters.config import ClusterConfig
    from postclusters.plans import jobs

    # Made up: two answered questions of each of two languages, and a header line.
    lines = ["type,id,accepted,parent,score,tag"]
    for q, (tag, score) in enumerate([("A", 1), ("A", 9), ("B", 2), ("B", 2)], 1):
        lines += [f"1,{q},,,0,{tag}", f"2,{q + 10},,{q},{score},"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "dump.csv").write_text("\n".join(lines) + "\n")
    config = ClusterConfig(languages=("A", "B"), lang_spread=1000, k=1)
    got = jobs.cluster_dump_folder(spark, str(tmp_path / "in"), config, str(tmp_path / "out"))
    assert [(r["rank"], r["language"], r["cluster_size"], r["median_score"]) for r in got.orderBy("rank").collect()] == [
        (1, "A", 2, 5), (2, "B", 2, 2)]
