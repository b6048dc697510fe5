"""Every job over the odd tables, column by column against a plain version of what it promises."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postclusters.llm import queries
from tests.llm.test_texts import plain_simhash

PHRASES = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fold(doc_id: int | None, of: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % of


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def docs(spark, odd_dir) -> list:
    return spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang").collect()


@pytest.fixture(scope="module")
def vectors(spark, odd_dir) -> list[tuple]:
    """Id, components and label of the vectors whose components are all finite."""
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    return [(i, np.array(v, dtype=float), label) for i, v, label in rows
            if v and all(c is not None and math.isfinite(c) for c in v)]


def test_languages(spark, odd_dir, docs):
    found = queries.identify_language(spark, odd_dir).collect()
    assert Counter((r["doc_id"], r["held_out"]) for r in found) == Counter(
        (d, None if d is None else fold(d, 3) == 1) for d, *_ in docs)
    assert all(0 <= r["score"] <= 1 for r in found)
    learned = {lang for d, text, lang in docs if lang and text and d is not None and fold(d, 3) != 1}
    assert {r["lang_pred"] for r in found} <= learned | {"und"}
    without = Counter(d for d, text, _ in docs if not any(c.isalpha() for c in text or ""))
    assert Counter(r["doc_id"] for r in found if r["lang_pred"] == "und") == without


def test_fingerprints_and_components(spark, odd_dir, docs):
    found = queries.simhash_components(spark, odd_dir).collect()
    prints = {text: plain_simhash(text) for _, text, _ in docs}
    assert Counter((r[0], r[1]) for r in found) == Counter((d, f"{prints[text]:016x}") for d, text, _ in docs)
    distinct = np.array(sorted(set(prints.values())), dtype=np.uint64)
    linked = np.bitwise_count(distinct[:, None] ^ distinct[None, :]) <= 3
    least = np.array([min(d for d, text, _ in docs if d is not None and prints[text] == p) for p in distinct.tolist()])
    for _ in distinct:
        least = np.where(linked, least[None, :], 2**62).min(1)
    of = {f"{p:016x}": component for p, component in zip(distinct.tolist(), least.tolist())}
    assert all(r["component_id"] == of[r["fingerprint"]] for r in found)


def test_encodings_and_token_counts(spark, odd_dir, docs):
    folder = os.environ["TOKENIZER_DIR"]
    words = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    by_word, by_piece, counts = Counter(), Counter(), Counter()
    for d, text, _ in docs:
        text = text or ""
        ids = words.encode(text, add_special_tokens=False).ids
        by_word[d, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(words.decode(ids, skip_special_tokens=False).encode())] += 1
        ids = pieces.encode(text, add_eos=True)
        by_piece[d, len(ids), sha(" ".join(map(str, ids)).encode()), sha(pieces.decode(ids).encode())] += 1
        counts[d, len(text.encode()), len(ids) - 1, len(ids) - 1 > 4096] += 1
    assert rows_of(queries.encode_documents(spark, odd_dir)) == by_word
    assert rows_of(queries.encode_document_pieces(spark, odd_dir)) == by_piece
    assert rows_of(queries.count_document_tokens(spark, odd_dir)) == counts


def test_language_model(spark, odd_dir, docs):
    tokens = [(d, [*re.findall(r"[^\x20\x09-\x0D]+", lowered(text)), ""]) for d, text, _ in docs]
    seen = Counter(w for d, ws in tokens if d is not None and fold(d, 10) != 0 for w in ws)
    n, floor = seen.total(), 0.1 * (len(seen) + 1)
    expected = sorted((d or 0, fold(d, 10) == 0, len(ws), sum(w in seen for w in ws), n,
                       sum(math.log10((seen[w] + 0.1) / (n + floor)) for w in ws)) for d, ws in tokens)
    found = queries.score_language_model(spark, odd_dir).collect()
    for row, plain in zip(sorted((r[0] or 0, *r[1:6]) for r in found), expected, strict=True):
        assert row[:5] == plain[:5] and row[5] == pytest.approx(plain[5])
    assert all(r["score"] <= 0 for r in found)
    held_out = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_licence_phrases(spark, odd_dir, docs):
    expected = Counter()
    for d, text, _ in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        places = [(i, label) for i in range(len(words)) for label, p in PHRASES.items() if words[i : i + len(p)] == p]
        starts = [i for i, _ in places]
        expected[d, len(words), len(places), min(starts, default=None), max(starts, default=None),
                 ",".join(sorted({label for _, label in places}))] += 1
    found = queries.find_licenses(spark, odd_dir).collect()
    assert Counter(tuple(r[:6]) for r in found) == expected
    assert all(set(r["base_labels"].split(",")) <= {"", *r["labels"].split(",")} and 0 <= r["score"] <= 1 for r in found)


def test_quality_learns_nothing_from_held_out_rows(spark, odd_dir, docs, monkeypatch):
    found = queries.score_quality(spark, odd_dir).collect()
    assert Counter((r[0], r[1]) for r in found) == Counter((d, None if d is None else fold(d, 5) == 0) for d, *_ in docs)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)
    read = queries.table

    def turned(spark, folder, name):  # the same tables, but with wrong labels on the held-out rows
        rows = read(spark, folder, name)
        wrong = F.when(queries.part(5) == 0, 1 - F.col("quality")).otherwise(F.col("quality"))
        return rows.withColumn("quality", wrong) if name == "labels" else rows

    monkeypatch.setattr(queries, "table", turned)
    again = sorted((r[0] or 0, r[2]) for r in queries.score_quality(spark, odd_dir).collect())
    assert np.allclose(again, sorted((r[0] or 0, r[2]) for r in found), atol=1e-6)


def test_packing_keeps_every_token(spark, odd_dir, docs):
    total = Counter()
    for r in queries.pack_documents(spark, odd_dir).collect():
        assert r["length"] <= r["bucket"]
        total[r["doc_id"]] += r["length"]
    counted = Counter()
    for r in queries.count_document_tokens(spark, odd_dir).collect():
        counted[r["doc_id"]] += r["n_tokens"]
    assert +total == +counted


def test_nearest_vectors(spark, odd_dir, vectors):
    whole = {i: np.floor(256 * v) for i, v, _ in vectors}
    expected = [(q, rank, i, -score) for q in whole if q % 50 == 0 for rank, (score, i) in enumerate(
        sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5], 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, odd_dir).collect())) == sorted(expected)


def test_close_vectors(spark, odd_dir, vectors):
    units = [(i, v / np.linalg.norm(v), label) for i, v, label in vectors if label is not None and v.any()]
    near = np.stack([v for _, v, _ in units]) @ np.stack([v for _, v, _ in units]).T >= 0.98
    label = np.array([x for *_, x in units])
    links = (near & (label[:, None] == label)).sum(1) - 1
    found = queries.embedding_components(spark, odd_dir).collect()
    assert sum(r["n_links"] for r in found) >= 0.9 * links.sum()
    assert all(r["n_links"] == 0 or r["vec_id"] in {i for i, *_ in units} for r in found)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_whitened_vectors(spark, odd_dir, vectors):
    x = np.floor(1024 * np.stack([v for _, v, _ in vectors])).astype(int) + 100_000
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = np.abs((x - x.mean(0)) @ components[:, :-9:-1] / np.sqrt(values[:-9:-1]))
    found = queries.whiten_embeddings(spark, odd_dir).collect()
    assert len(found) == expected.size
    for k in range(8):
        assert np.allclose(sorted(abs(r["whitened"]) for r in found if r["component"] == k + 1), np.sort(expected[:, k]), atol=1e-8)
