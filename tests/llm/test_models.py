"""The models behind languages and quality scores against plain versions. All data are made up."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from postclusters.llm.katz import DISCOUNTED, discounts
from postclusters.llm.language import CHUNK, LanguageModel, language, word_probabilities
from postclusters.llm.quality import RIDGE, STATISTICS, WIDTH, fit_quality


def test_forward_backward_matches_all_labellings():
    """A text is entered and left by a transition from and to every language alike."""
    rng = np.random.default_rng(1)
    scores, transition = rng.uniform(0.1, 1, (6, 3)), rng.uniform(0.1, 1, (3, 3))
    expected = np.zeros((6, 3))
    for labels in product(range(3), repeat=6):
        steps = np.prod([transition[a, b] for a, b in zip(labels, labels[1:])])
        ends = transition[:, labels[0]].sum() * transition[labels[-1]].sum()
        expected[range(6), labels] += ends * steps * np.prod(scores[range(6), labels])
    found = word_probabilities(scores, np.array([6]), transition)
    assert np.allclose(found, expected / expected.sum(1, keepdims=True))


def test_long_texts_are_labelled_like_one_chain():
    """Texts beyond a chunk, between others, against message passing word by word."""
    rng = np.random.default_rng(2)
    lengths = np.array([3, 5 * CHUNK + 7, 1, CHUNK, 2 * CHUNK])
    scores, transition = rng.uniform(0.01, 1, (lengths.sum(), 4)), rng.uniform(0.1, 1, (4, 4))
    found, at = word_probabilities(scores, lengths, transition), 0
    for n in lengths:
        part = scores[at : at + n]
        sides = []
        for s, t in ((part, transition), (part[::-1], transition.T)):
            state, out = np.full(4, 0.25), []
            for row in s:
                state = state @ t * row
                state = state / state.sum()
                out.append(state)
            sides.append(np.array(out))
        both = sides[0] * sides[1][::-1] / part
        assert np.allclose(found[at : at + n], both / both.sum(1, keepdims=True))
        at += n


def test_numerals_are_no_letters(spark):
    model = LanguageModel(["xx"], {}, np.zeros((0, 1)), np.ones((1, 1)))
    texts = ["½ ² ①", "Ⅷ", "12 .", "", None, "½ a", "é", "a" * 100_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, lang_pred string")
    found = docs.select("id", language(docs, model, F.col("text")).alias("found")).orderBy("id").select("found.*").collect()
    assert [r["lang_pred"] for r in found] == ["und"] * 5 + ["xx"] * 3
    assert [r["score"] for r in found] == pytest.approx([0] * 5 + [1] * 3)


def test_discounts_of_irregular_counts():
    """More n-grams seen four times than three times must not switch discounting off."""
    factors = discounts(np.array([0, 1000, 300, 100, 140, 40, 30]))
    assert factors[0] == factors[-1] == 1 and (np.diff(factors[1:]) > 0).all() and 0 < factors[1]
    rising = discounts(np.array([0, 1, 2, 3, 4, 5, 6]))
    assert ((0 < rising) & (rising <= 1)).all() and len(rising) == DISCOUNTED + 2
    assert (discounts(np.array([0, 5, 0, 0, 0, 0, 0])) == 1).all()


def test_ridge_weights_and_kernel(spark):
    rng = np.random.default_rng(3)
    stats = rng.normal(size=(400, STATISTICS))
    label = (stats[:, 0] + 0.3 * rng.normal(size=400) > 0).astype(int)
    rows = [(s, int(y), "x") for s, y in zip(stats.tolist(), label)] + [(stats[0].tolist(), None, "x")]
    model = fit_quality(spark.createDataFrame(rows, "stats array<double>, label int, text string").repartition(3))
    z = model.features([*stats])
    expected = np.linalg.solve(z.T @ z + RIDGE * np.eye(z.shape[1]) / z.shape[1], z.T @ label)
    assert np.allclose(model.weights, expected, atol=1e-6)
    scaled = (stats - stats.mean(0)) / stats.std(0)
    apart = ((scaled[:50, None] - scaled[None, :50]) ** 2).sum(-1)
    assert np.abs(z[:50, :-1] @ z[:50, :-1].T - np.exp(-apart / (2 * WIDTH**2))).mean() < 0.06
