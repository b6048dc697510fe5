"""Languages of texts by a linear-chain conditional random field over words.

Each word is scored for every language by the sum of its features' weights:
the word itself (the lexicon), its first and last letters (affixes) and its
letter triples (n-grams). Learned transition weights say how readily one
language follows another. Forward-backward over a whole text gives each word's
language probabilities, also where languages are mixed; the text's language is
the one with the largest share of words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from postclusters.operators.seeding import first_of_each

UNKNOWN = "und"      # language of a text without letters
PIECE = 12           # words of one language in a row in the training sequences
PIECES = 4           # pieces taken from each sampled text, from places all over it
SEQUENCE = 48        # words in a training sequence, of mixed languages
CHUNK = 64           # words that forward-backward takes as one unit in a long text
WORDS = 200_000      # words of a batch labelled at once
REMEMBERED = 400_000  # distinct words whose scores one worker keeps

find_words = re.compile(r"[^\W\d_]{1,40}").findall  # a longer run without spaces counts as several words


def has_letters(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def word_features(word: str) -> list[str]:
    """Lexicon entry, affixes of one to three letters, and letter triples of a lower-case word."""
    return ["=" + word, "^" + word[:1], "^" + word[:2], "^" + word[:3], word[-1:] + "$", word[-2:] + "$",
            word[-3:] + "$", *[word[i : i + 3] for i in range(len(word) - 2)]]


def messages(scores: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Forward messages of texts laid end to end: for each word, the languages' probabilities
    given the words up to it.

    Long texts are cut into chunks. The product of a chunk's matrices carries a
    message over the whole chunk, so all chunks advance side by side, word by word.
    """
    n = scores.shape[1]
    chunks = -(-lengths // CHUNK)
    text_of = np.repeat(np.arange(len(lengths)), chunks)
    rank = np.arange(chunks.sum()) - np.repeat(chunks.cumsum() - chunks, chunks)
    begin = (lengths.cumsum() - lengths)[text_of] + rank * CHUNK
    size = np.minimum(CHUNK, lengths[text_of] - rank * CHUNK)
    word = np.minimum(begin[:, None] + np.arange(CHUNK), len(scores) - 1)
    grid = scores[word]                                   # chunk, place, language
    state = np.full((len(begin), n), 1 / n, scores.dtype)             # the message that enters each chunk
    full = np.flatnonzero(chunks[text_of] > rank + 1)     # chunks that another one follows
    if len(full):
        over = np.broadcast_to(np.eye(n, dtype=scores.dtype), (len(full), n, n))
        for i in range(CHUNK):
            over = (over @ transition) * grid[full, i][:, None, :]
            over = over / over.sum((1, 2), keepdims=True)
        for r in range(int(rank[full].max()) + 1):
            now = np.flatnonzero(rank[full] == r)
            passed = np.einsum("ij,ijk->ik", state[full[now]], over[now])
            state[full[now] + 1] = passed / passed.sum(1, keepdims=True)
    out = np.empty_like(scores)
    for i in range(int(size.max(initial=0))):
        state = (state @ transition) * grid[:, i]
        state = state / state.sum(1, keepdims=True)
        within = size > i
        out[begin[within] + i] = state[within]
    return out


def word_probabilities(scores: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Forward-backward: each word's language probabilities given its whole text."""
    forward = messages(scores, lengths, transition)
    backward = messages(scores[::-1], lengths[::-1], transition.T)[::-1]
    both = forward * backward / scores
    return both / both.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages, feature numbers, their weights per language, and the transition matrix."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transition: np.ndarray
    known: dict[str, int] = field(default_factory=dict, repr=False)  # of one worker: word to row of table
    table: np.ndarray | None = field(default=None, repr=False)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row per word: positive scores of the languages, from the features' weights."""
        number = self.features.get
        found = [[i for i in map(number, word_features(w)) if i is not None] for w in words]
        flat = np.fromiter((i for f in found for i in f), dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), [len(f) for f in found])
        total = np.stack([np.bincount(owner, w, len(words)) for w in self.weights[flat].T], axis=1)
        return np.exp(np.clip(total - total.max(1, keepdims=True), -30, 0)).astype(np.float32)

    def rows(self, words: list[str]) -> np.ndarray:
        """The scores of words in a row; distinct words are scored once."""
        known = self.known
        places = [*map(known.get, words)]
        if None in places:
            if self.table is None or len(known) > REMEMBERED:
                known.clear()
                self.table = np.empty((0, len(self.languages)), np.float32)
            start = len(known)
            new = [w for w in dict.fromkeys(words) if w not in known]
            known.update(zip(new, range(start, start + len(new))))
            if len(known) > len(self.table):
                self.table = np.concatenate([self.table[:start], np.empty((len(known), len(self.languages)), np.float32)])
            self.table[start : len(known)] = self.word_scores(new)
            places = [*map(known.__getitem__, words)]
        return self.table[np.array(places)]

    def label_words(self, text: str) -> list[tuple[str, str]]:
        """Each word of a text with its likeliest language."""
        words = find_words(text.lower())
        if not words or not self.languages:
            return [(w, UNKNOWN) for w in words]
        best = word_probabilities(self.rows(words), np.array([len(words)]), self.transition).argmax(1)
        return [(w, self.languages[i]) for w, i in zip(words, best)]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang_pred`` and ``score``, the mean probability of that language over the words."""
        languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        words: list[str] = []
        lengths: list[int] = []
        places: list[int] = []

        def label() -> None:
            of_words = word_probabilities(self.rows(words), np.array(lengths), self.transition)
            shares = np.add.reduceat(of_words, np.cumsum([0, *lengths[:-1]])) / np.array(lengths)[:, None]
            for place, share in zip(places, shares):
                languages[place], scores[place] = self.languages[share.argmax()], min(1.0, share.max())
            for x in (words, lengths, places):
                x.clear()

        for place, text in enumerate(texts):
            found = find_words(text.lower()) if text and self.languages else []
            if found:
                words += found
                lengths.append(len(found))
                places.append(place)
            if len(words) > WORDS:
                label()
        if words:
            label()
        return pd.DataFrame({"lang_pred": languages, "score": scores})


def training_pieces(docs: DataFrame, per_language: int) -> list[tuple[str, list[str]]]:
    """Language and words of short pieces from ``per_language`` different texts of each language, or all it has.

    ``docs`` has ``text`` and ``lang``; the texts with letters that come first
    by a hash of their content are picked, each once however many copies it has.
    """
    docs = docs.where(F.col("lang").isNotNull() & has_letters(F.col("text"))).select(
        "lang", "text", F.xxhash64("text").alias("hash"))
    first = first_of_each(docs.select("lang", "hash").distinct(), "lang", ["hash"], per_language)
    picked = docs.join(F.broadcast(first.select("lang", "hash")), ["lang", "hash"], "left_semi").groupBy(
        "lang", "hash").agg(F.min("text").alias("text"))

    def pieces(batches):
        for batch in batches:
            out = []
            for lang, text in zip(batch["lang"], batch["text"]):
                words = find_words(text.lower())
                for at in np.unique(np.linspace(0, max(0, len(words) - PIECE), PIECES).astype(int)):
                    out.append((lang, words[at : at + PIECE]))
            yield pd.DataFrame([x for x in out if x[1]], columns=["lang", "words"])

    found = picked.select("lang", "text").mapInPandas(pieces, "lang string, words array<string>")
    return sorted((r["lang"], list(r["words"])) for r in found.collect())  # at most PIECES of each picked text


def fit_language(docs: DataFrame, per_language: int = 500, steps: int = 50, seed: int = 7) -> LanguageModel:
    """Fit on a bounded sample of ``docs`` (``text`` and ``lang``): up to ``per_language`` different texts each.

    Pieces of different texts are strung together, so the model sees languages
    change within a sequence. Rows with a null text or language don't count;
    without any others, every text is of unknown language.
    """
    pieces = training_pieces(docs, per_language)
    languages = sorted({lang for lang, _ in pieces})
    n = len(languages)
    if not n:
        return LanguageModel([], {}, np.zeros((0, 0)), np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    words = [(w, languages.index(lang)) for i in rng.permutation(len(pieces))
             for lang, piece in [pieces[i]] for w in piece]
    words = words * -(-SEQUENCE // len(words))
    sequences = len(words) // SEQUENCE
    words = words[: sequences * SEQUENCE]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for w, _ in words))}
    ids = np.array([vocabulary[w] for w, _ in words]).reshape(sequences, SEQUENCE)
    truth = np.eye(n)[[lang for _, lang in words]].reshape(sequences, SEQUENCE, n)

    features: dict[str, int] = {}
    of_word = [[features.setdefault(f, len(features)) for f in word_features(w)] for w in vocabulary]
    flat = np.concatenate(of_word)
    owner = np.repeat(np.arange(len(of_word)), [len(f) for f in of_word])

    def add_up(values: np.ndarray, to: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(to, v, size) for v in values.T], axis=1)

    lengths = np.full(sequences, SEQUENCE)
    pairs = np.einsum("sti,stj->ij", truth[:, :-1], truth[:, 1:])
    parameters = [np.zeros((len(features), n)), np.zeros((n, n))]
    first, second = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):  # gradient ascent on the likelihood, with Adam's step sizes
        weights, links = parameters
        total = add_up(weights[flat], owner, len(of_word))[ids]
        scores = np.exp(np.clip(total - total.max(2, keepdims=True), -30, 0)).reshape(-1, n)
        transition = np.exp(links)
        forward = messages(scores, lengths, transition)
        backward = messages(scores[::-1], lengths, transition.T)[::-1]
        both = forward * backward / scores
        labels = (both / both.sum(1, keepdims=True)).reshape(truth.shape)
        a, b = forward.reshape(truth.shape)[:, :-1], backward.reshape(truth.shape)[:, 1:]
        joint = a[..., :, None] * transition * b[..., None, :]
        joint /= joint.sum((2, 3), keepdims=True)
        missing = add_up((truth - labels).reshape(-1, n), ids.ravel(), len(of_word))
        gradients = [add_up(missing[owner], flat, len(features)) - 0.02 * weights,
                     pairs - joint.sum((0, 1)) - 0.02 * links]
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            parameters[i] = parameters[i] + 0.1 * (first[i] / (1 - 0.9**step)) / (
                np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, features, parameters[0], np.exp(parameters[1]).astype(np.float32))


def language(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """The struct ``lang_pred, score`` of each text; ``und`` and 0 for one that is null or has no letter.

    Of equally likely languages, the first by name is taken. Each row is
    labelled by itself, whatever other rows and columns there are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    # Words can consist of numerals such as fractions, which are no letters.
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(has_letters(text), predict(text)).otherwise(nothing)
