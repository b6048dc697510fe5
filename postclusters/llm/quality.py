"""Quality scores of whole texts by a kernel method fitted in one pass.

Statistics of a text (character classes, word shapes, repetition) go through
random Fourier features, whose inner products approximate a Gaussian kernel.
Every task adds its labelled rows to the normal equations, the sums meet in a
tree, and one small solve gives ridge scores. Isotonic calibration, from a
histogram of the scores over fixed bins, turns them into probabilities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from postclusters.llm.sums import summed

FEATURES = 192  # random Fourier features
WIDTH = 4.0     # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1.0     # added to the diagonal of the normal equations
BINS = np.linspace(-0.5, 1.5, 1001)  # of ridge scores, for the calibration

# Classes of bytes: lower case, upper case, digits, white space, punctuation, the rest.
BYTE_CLASS = np.full(256, 5, dtype=np.uint8)
BYTE_CLASS[33:127] = 4
for _class, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 10, 11, 12, 13, 32))):
    BYTE_CLASS[list(_bytes)] = _class

STATISTICS = 16
double_mark = re.compile(rb"[!-/:-@\[-`{-~]{2}").findall


def text_statistics(text: str | None) -> np.ndarray:
    """Fixed numbers about a whole text; all zero for a null or empty one."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    if not words:
        return np.zeros(STATISTICS)
    codes = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    classes = np.bincount(BYTE_CLASS, weights=codes, minlength=6) / len(data)
    marks = codes[33:127][BYTE_CLASS[33:127] == 4]
    n = len(words)
    return np.array([
        *classes,
        np.log1p(len(data)),
        np.log1p(len(data) / n),
        len(set(words)) / n,
        np.log1p(n / len(set(words))),
        np.log1p(len(data) / len(lines)),
        len(set(lines)) / len(lines),
        classes[1] / max(1e-9, classes[0] + classes[1] + classes[5]),
        marks.max() / n,
        np.count_nonzero(marks) / 32,
        len(double_mark(data)) / n,
    ])


@F.pandas_udf(ArrayType(DoubleType()))
def statistics(texts: pd.Series) -> pd.Series:
    """The statistics of each text as a column."""
    return texts.map(text_statistics)


@dataclass(frozen=True)
class QualityModel:
    """Scale of the statistics, the random features, their weights and the calibration."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray         # ridge scores ...
    calibrated: np.ndarray  # ... and the share of good texts at each, never falling

    def features(self, stats: pd.Series) -> np.ndarray:
        x = (np.stack(stats) - self.mean) / self.spread
        waves = np.cos(np.clip(x, -8, 8) @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def ridge_scores(self, stats: pd.Series) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: Column) -> Column:
        """The score of each text, 0 to 1, from its ``statistics`` column."""

        @F.pandas_udf("double")
        def score(values: pd.Series) -> pd.Series:
            return pd.Series(np.interp(self.ridge_scores(values), self.raw, self.calibrated))

        return score(stats)


def isotonic(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The closest never-falling shares to ``positive / total``, by pooling neighbours that fall."""
    blocks: list[list[float]] = []  # positives, rows, bins
    for p, n in zip(positive, total):
        blocks.append([p, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            for i, x in enumerate(blocks.pop()):
                blocks[-1][i] += x
    return np.repeat([p / n for p, n, _ in blocks], [int(b) for *_, b in blocks])


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on all rows of ``labelled``: columns ``stats`` (see ``statistics``) and ``label`` (0 or 1).

    Rows with a null label don't count. Without rows, every text scores 0.5.
    """
    rows = labelled.where("label IS NOT NULL").selectExpr("stats", "CAST(label AS double) AS label")
    rng = np.random.default_rng(seed)
    directions = rng.normal(scale=1 / WIDTH, size=(STATISTICS, FEATURES))
    phases = rng.uniform(0, 2 * np.pi, FEATURES)

    def moments(batch: pd.DataFrame) -> np.ndarray:
        x = np.stack(batch["stats"]) if len(batch) else np.zeros((0, STATISTICS))
        return np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])

    sums = summed(rows, moments)
    if not np.any(sums):
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), directions, phases,
                            np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    n, mean, square = sums[0], sums[1 : 1 + STATISTICS] / sums[0], sums[1 + STATISTICS :] / sums[0]
    spread = np.sqrt(np.maximum(square - mean**2, 1e-6))
    model = QualityModel(mean, spread, directions, phases, np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(batch: pd.DataFrame) -> np.ndarray:
        if not len(batch):
            return np.zeros((FEATURES + 1) * (FEATURES + 2))
        z = model.features(batch["stats"])
        return np.concatenate([(z.T @ z).ravel(), z.T @ batch["label"].to_numpy()])

    flat = summed(rows, equations)
    size = FEATURES + 1
    gram = flat[: size * size].reshape(size, size) + RIDGE * np.eye(size) / size
    weights = np.linalg.solve(gram, flat[size * size :])
    model = QualityModel(mean, spread, directions, phases, weights, np.zeros(1), np.zeros(1))

    def histogram(batch: pd.DataFrame) -> np.ndarray:
        if not len(batch):
            return np.zeros(2 * len(BINS))
        at = np.searchsorted(BINS, np.clip(model.ridge_scores(batch["stats"]), BINS[0], BINS[-1]))
        label = batch["label"].to_numpy()
        return np.concatenate([np.bincount(at, label, len(BINS)), np.bincount(at, minlength=len(BINS))])

    positive, total = summed(rows, histogram).reshape(2, -1)
    met = total > 0
    return QualityModel(mean, spread, directions, phases, weights, BINS[met],
                        isotonic(positive[met], total[met]))
