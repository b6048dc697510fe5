"""The corpus pipeline, stage by stage and as a whole. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
from corpus_pipeline import keep_good, keep_one_of_each, make_batches

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, "xx", "made up", 1) for i, t in texts], SCHEMA)


def test_poor_documents_go_as_labelled(spark, tmp_path):
    good = [(i, f"a quiet sentence about river number {i} and the hills around it. " * 5) for i in range(100)]
    poor = [(100 + i, f"$$$ !!! {i} ### @@@ %%% " * 12) for i in range(100)]
    odd = [(200, None), (201, ""), good[0], (None, good[1][1])]
    docs = documents(spark, good + poor + odd)
    spark.createDataFrame([(i, int(i < 100)) for i in range(0, 200, 2)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = keep_good(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert set(range(100)) <= set(ids) and not set(range(100, 200)) & set(ids)
    assert ids.count(0) == 2 and None in ids
    assert keep_good(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_one_of_each_group_stays(spark):
    texts = [(5, "one two three four"), (3, "one two three four"), (9, "ONE two  three four"), (7, "something else entirely here"),
             (7, "something else entirely here"), (1, None), (2, ""), (None, "a text without an id")]
    docs = documents(spark, texts)
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 7]
    assert keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_batches_hold_every_document(spark):
    found = make_batches(spark, documents(spark, [(1, "a b c"), (1, "a b c"), (2, None), (None, "word " * 9000)]), "").collect()
    assert [r["length"] for r in found if r["doc_id"] == 2] == [0] and sum(r["doc_id"] == 1 for r in found) == 2
    assert sum(r["length"] for r in found if r["doc_id"] is None) > 4096


def test_whole_run(spark, odd_dir):
    docs = {r["doc_id"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id").collect()}
    batches = corpus_pipeline.run(spark, odd_dir)
    kept = {r["doc_id"] for r in batches.collect()}
    assert batches.columns == ["doc_id", "start", "length", "bucket", "batch"]
    assert kept < docs and len(kept) > len(docs) / 2
