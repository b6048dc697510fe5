"""Text operators against the tokenizer libraries, brute force and held-out rows. All texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from postclusters.llm import katz
from postclusters.llm.bpe import encode_texts
from postclusters.llm.katz import WORD_BITS, discounts, fit_katz, score_texts
from postclusters.llm.language import fit_language, language, training_pieces
from postclusters.llm.license_texts import TEXTS
from postclusters.llm.licenses import NOTICES, PHRASES, scan_licenses
from postclusters.llm.packing import bucket_bounds, pack
from postclusters.llm.pieces import PieceCounter, count_pieces, read_file
from postclusters.llm.quality import fit_quality, isotonic, statistics
from postclusters.llm.simhash import near_duplicates, simhash

SYLLABLES = {"xx": ["ba", "do", "ki", "lu"], "yy": ["streng", "wald", "icht", "bur"]}


def sentence(lang: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    letters = "ab  \n\t\r▁é’'s 12ΣİßǅẞÀ.,-漢😀\x1c "
    odd = [None, "", " ", "\n", " a", "a ", "a  b \n c", "<|endoftext|>x<|startoftext|>", "THE the The", "word " * 30_000]
    return odd + ["".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(300)] + ["THE the The"]


@pytest.fixture(scope="module")
def odd_docs(spark, odd_texts):
    """Repeated rows, a null id, and columns named like those that operators make."""
    rows = [(i if i else None, t, "x", 1, "k") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows + rows[-2:], "doc_id long, text string, id string, fp int, words string")


def test_token_counts_match_the_library(odd_docs):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = Counter(map(tuple, count_pieces(odd_docs).collect()))
    assert got == Counter((r["doc_id"], len((r["text"] or "").encode()), len(model.encode(r["text"] or "")))
                          for r in odd_docs.collect())


def test_many_texts_take_one_call_of_the_model(odd_texts):
    counter = PieceCounter(read_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    model, calls = counter.processor, []

    class Recorded:
        def __getattr__(self, name):
            return getattr(model, name)

        def encode(self, texts, **options):
            calls.append(texts)
            return model.encode(texts, **options)

    counter.processor = Recorded()
    expected = [len(model.encode(t or "")) for t in odd_texts]
    assert counter.counts(odd_texts) == counter.counts(odd_texts) == expected
    assert len(calls) == 1 and len(set(calls[0])) == len(calls[0])


def test_ids_and_decoded_text_match_the_library(odd_docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter()
    for r in odd_docs.collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        expected[r["doc_id"], np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r[0], bytes(r[1]), r[2]) for r in encode_texts(odd_docs).collect()) == expected


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, odd_texts):
    rng = random.Random(3)
    long = [sentence("xx", 300, rng) for _ in range(4)]
    texts = odd_texts + long + [t.replace("ba", "zz", 1) for t in long for _ in range(2)] + [f"{t} {i}" for t in long for i in range(9)]
    prints = [plain_simhash(t) for t in texts]
    assert [simhash(t) & (1 << 64) - 1 for t in texts] == prints
    component = list(range(len(texts)))
    for _ in texts:
        before = list(component)
        for i, p in enumerate(prints):
            component[i] = min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3)
        if before == component:
            break
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == dict(enumerate(component))


def test_licence_phrases_match_a_plain_search(spark, odd_texts):
    notice = "Licensed under CC BY-NC 4.0. All rights\nreserved, all RIGHTS reserved; GNU General Public License, version 3."
    texts = odd_texts + [notice, notice * 3, "cc by", "by cc", "all rights all rights reserved"]
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
    expected = {}
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = sorted((label, at) for label, phrase in phrases.items() for at in range(len(words))
                        if words[at : at + len(phrase.split())] == phrase.split())
        expected[i] = len(words), places
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], sorted((m["label"], m["start"]) for m in r["matches"] if m["base"]))
            for r in found} == expected
    assert {m["label"] for r in found for m in r["matches"]} >= {"cc-by-nc", "gpl-3.0"}


def test_changed_and_shortened_licence_texts_are_found(spark):
    """Copies in other letters, with inserted words, cut in half and repeated; a key phrase alone is no copy."""
    filler = "some words about nothing in particular " * 40
    docs, expected = [], {}
    for n, (label, key, text) in enumerate(TEXTS):
        words = text.split()
        half = max(len(words) // 2, 30)
        changed = [text, filler + text.upper() + filler, " ".join(words[:22] + ["made", "up", "words"] + words[22:]),
                   " ".join(words[:half]) if label != "zlib" else " ".join(words[half:]), text + " " + text]
        for i, copy in enumerate(changed):
            docs.append((10 * n + i, copy))
            expected[10 * n + i] = label, True
        docs.append((10 * n + 9, filler + key + filler))
        expected[10 * n + 9] = label, False
    short = {notice.label for notice in PHRASES + NOTICES}
    for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        label, is_copy = expected[r["doc_id"]]
        labels = {m["label"] for m in r["matches"]}
        assert label in labels if is_copy else label not in labels - short, r["doc_id"]


def test_language_model_sums_to_one_and_beats_single_words(spark):
    rng = random.Random(2)
    words = lambda: rng.choice(["new york", "old town", f"w{rng.randint(0, 300)}"])
    texts = [" ".join(words() for _ in range(40)) for _ in range(100)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_katz(docs)
    assert all((0 < f).all() and (f[1:6] < 1).all() for f in (model.factors, model.pair_factors))
    alone = model.word_probability(model.counts)
    assert alone.sum() + model.unseen == pytest.approx(1)  # every word of so small a corpus is frequent
    keys, n = np.array(model.pairs.collect()).T
    pair_logs = model.pair_gains()(keys, n) + model.weight_logs[keys >> WORD_BITS] + np.log10(alone[keys & (1 << WORD_BITS) - 1])
    for history in set((keys >> WORD_BITS).tolist()):
        seen = keys >> WORD_BITS == history
        after = np.full(len(alone), 10.0 ** model.weight_logs[history]) * alone
        after[keys[seen] & (1 << WORD_BITS) - 1] = 10.0 ** pair_logs[seen]
        assert after.sum() + 10.0 ** model.weight_logs[history] * model.unseen == pytest.approx(1)
    scored = score_texts(docs, model).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens"), F.sum("n_known")).first()
    assert scored[0] > scored[1] and scored[2] == scored[3] == model.tokens


def test_pairs_of_rare_words_count_in_a_large_corpus(spark):
    """Against a plain model; words seen up to six times have a share of under 2**-20."""
    rng = random.Random(3)
    filler, times = "the " * 100_000, 66
    texts = [" ".join(rng.choice(["new york", "the", f"w{rng.randint(0, 150)}"]) for _ in range(8)) for _ in range(80)]
    rows = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_katz(rows(texts).select("text").unionByName(
        spark.range(times).select(F.repeat(F.lit("the "), 100_000).alias("text"))))

    words, pairs = Counter(), Counter()
    for text, n in [*((t, 1) for t in texts), (filler, times)]:
        tokens = [*text.split(), ""]
        for counts, found in ((words, tokens), (pairs, zip(tokens, tokens[1:]))):
            for x, k in Counter(found).items():
                counts[x] += n * k
    factors = [discounts(np.array([0, *(sum(n == r for n in c.values()) for r in range(1, 7))])) for c in (words, pairs)]
    kept = lambda n, f: f[min(n, 6)] * n
    total = sum(words.values())
    freed = 1 - sum(kept(n, factors[0]) for n in words.values()) / total
    least = 1 / (total + 1)
    own = {w: kept(n, factors[0]) / total * (1 if freed >= least else (1 - least) / (1 - freed)) for w, n in words.items()}
    after = {}
    for (h, w), n in pairs.items():
        after.setdefault(h, {})[w] = kept(n, factors[1]) / words[h]

    def log(h, w):
        seen = after.get(h, {})
        scale = min(1, words[h] / (words[h] + 1) / sum(seen.values())) if seen else 1
        if w in seen:
            return np.log10(seen[w] * scale)
        weight = (1 - scale * sum(seen.values())) / max(1 - sum(own[x] for x in seen), 1e-12)
        return np.log10(weight * own.get(w, max(freed, least)))

    asked = [*texts, "w1 w2 w3 new w4", "w5 unseen york w6", "unseen", "", "the the"]
    expected = []
    for text in asked:
        tokens = [*text.split(), ""]
        expected.append(np.log10(own.get(tokens[0], max(freed, least))) + sum(map(log, tokens, tokens[1:])))
    assert sum(n < total / 2**20 for n in words.values()) > 50
    found = dict(score_texts(rows(asked), model).select("doc_id", "score").collect())
    assert [found[i] for i in range(len(asked))] == pytest.approx(expected)


def test_word_pairs_share_rows(spark, monkeypatch):
    """Pairs are kept in parts, not as a row each, and any number of parts gives the same scores."""
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randint(0, 40)}" for _ in range(30)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    models = [fit_katz(docs)]
    monkeypatch.setattr(katz, "PART", 200)
    models.append(fit_katz(docs))
    assert [m.all_pairs.count() for m in models] == [m.parts for m in models] == [1, 1 + 60 * 31 // 200]
    one, many = (dict(score_texts(docs, m).select("doc_id", "score").collect()) for m in models)
    assert len(one) == 60 and many == pytest.approx(one)


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(lang, 30, rng), lang) for i in range(100) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows + [(1, None, "xx"), (2, "12 !", "yy"), (3, "ba do", None)],
                                 "doc_id long, text string, lang string")
    model = fit_language(docs.where("doc_id < 50"))
    found = docs.where("doc_id >= 50").select("lang", language(docs, model, F.col("text")).alias("f")).collect()
    assert all(r["lang"] == r["f"]["lang_pred"] and 0.5 < r["f"]["score"] <= 1 for r in found)
    mixed = sentence("xx", 8, rng) + " " + sentence("yy", 100, rng) + " " + sentence("xx", 8, rng)
    labels = [lang for _, lang in model.label_words(mixed)]
    assert labels == ["xx"] * 8 + ["yy"] * 100 + ["xx"] * 8
    empty = docs.where("text IS NULL OR text = '12 !'").select(language(docs, model, F.col("text")).alias("f"))
    assert {tuple(r["f"]) for r in empty.collect()} == {("und", 0.0)}


def test_every_language_is_learned_despite_copies(spark):
    texts = [("xx", "ba do ki lu", 3000), ("yy", "streng wald", 2000), ("yy", "icht bur", 2000), ("zz", "mo ne", 1)]
    docs = spark.createDataFrame(texts, "lang string, text string, copies int").select(
        "lang", "text", F.explode(F.sequence(F.lit(1), "copies")))
    assert training_pieces(docs, 2) == sorted((lang, text.split()) for lang, text, _ in texts)
    assert fit_language(docs, 1).languages == ["xx", "yy", "zz"]


def test_documents_stay_where_no_language_is_given(spark):
    rows = [(1, "ba do ki"), (2, "12 !"), (3, None), (4, "漢字"), (5, "")]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 4}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, sentence("xx", 60, rng).replace(" ", " *** " if i % 3 == 0 else " "), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(400, None, 0), (401, "", None)], "doc_id long, text string, label int")
    docs = docs.withColumn("stats", statistics("text"))
    model = fit_quality(docs.where("doc_id % 2 = 0"))
    scored = docs.where("label IS NOT NULL").select("label", model.score(F.col("stats")).alias("s")).collect()
    assert all((r["s"] >= 0.3) == r["label"] for r in scored)
    unlearned = fit_quality(docs.where("false"))
    assert {r["s"] for r in docs.select(unlearned.score(F.col("stats")).alias("s")).collect()} == {0.5}
    assert isotonic(np.array([0, 2, 1, 3.0]), np.array([1, 2, 2, 3.0])).tolist() == [0, 0.75, 0.75, 1]


def test_buckets_have_the_least_padding_and_batches_keep_the_budget(spark):
    from itertools import combinations

    lengths, counts = np.array([1, 2, 5, 6, 9, 20.0]), np.array([5, 1, 7, 2, 4, 1.0])
    padded = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    best = min(padded([*x, 20]) for x in combinations(lengths[:-1], 2))
    assert padded(bucket_bounds(lengths, counts, 3)) == best

    rng = random.Random(6)
    rows = [(i, rng.choice([None, 0, 7, 100, 250, 1000, rng.randint(1, 900)])) for i in range(500)]
    found = pack(spark.createDataFrame(rows + rows[:3], "doc_id long, n_tokens long"), context=300, buckets=4,
                 batch_tokens=2000).toPandas()
    total = found.groupby("doc_id").length.sum()
    assert all(total[i] == (n or 0) * (2 if i < 3 else 1) for i, n in rows)
    batches = found.groupby(["bucket", "batch"]).size().reset_index(name="n")
    assert (batches.bucket * batches.n <= 2000).all() and (found.length <= found.bucket).all()
    room = 2000 // batches.bucket
    assert ((batches.n < room).groupby(batches.bucket).sum() <= 1).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, n_tokens long")
    assert count_pieces(docs).count() == encode_texts(docs).count() == scan_licenses(docs).count() == 0
    assert near_duplicates(docs).count() == pack(docs).count() == score_texts(docs, fit_katz(docs)).count() == 0
    assert docs.select(language(docs, fit_language(docs), F.col("text"))).count() == 0
