"""Log-probabilities of texts under a Katz backoff model of words.

Word and word-pair counts are discounted by Good-Turing. A pair seen in
training has its own probability; any other word falls back to its own
frequency, times a weight of the word before it that makes the probabilities
of all words after it sum to one.

All words and all pairs are counted. A word is frequent by a fixed share of all
tokens, so frequent words are few at any corpus size (a share s has at most 1/s
members) and go to every task, as do pairs with such a share. The other pairs are
dealt into parts of bounded size, each packed into one binary value, so that
neither a pair nor the lookup of one is a row of its own. A pair goes where its
rare word goes, so a part has all that there is to know of its rare words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from postclusters.session import scratch_path

WORD_BITS = 20                # words and pairs with a share of 2**-20 of all tokens or more go to every task
DISCOUNTED = 5                # counts up to this are discounted
FLATTEST = -1.01              # slope of the smoothed counts of counts; counts are only discounted if they fall faster than 1 / r
END = b""                     # the token after a text's last word
COUNTED = 2_000_000           # tokens a task counts at once
SCORED = 1_000_000            # tokens a task scores at once
PART = 2_000_000              # training tokens whose pairs make up a part


def key_of(word: bytes) -> int:
    """A negative 56-bit hash that stands for the word."""
    return -1 - (xxhash.xxh64_intdigest(word) >> 8)


def pair_keys(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Numbers of word pairs: both places if both words are frequent, else a hash from 2**62 up."""
    mixed = histories.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + words.astype(np.uint64)
    return np.where((histories >= 0) & (words >= 0), histories << WORD_BITS | words,
                    (mixed & np.uint64((1 << 62) - 1)).astype(np.int64) | 1 << 62)


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Katz's factors for the counts 0 to DISCOUNTED + 1, from how many n-grams have each count.

    The counts of counts are smoothed by a straight line through their
    logarithms, since single ones can be irregular. With fewer than two of them
    there is no line, and nothing is discounted.
    """
    r, n = np.arange(1, DISCOUNTED + 2), count_of_counts[1:]
    factors, met = np.ones(DISCOUNTED + 2), n > 0
    if met.sum() > 1:
        slope = min(np.polyfit(np.log(r[met]), np.log(n[met]), 1)[0], FLATTEST)
        corrected, rest = ((r[:-1] + 1) / r[:-1]) ** (1 + slope), (DISCOUNTED + 1) ** (1 + slope)
        factors[1:-1] = (corrected - rest) / (1 - rest)
    return factors


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in the sorted ``keys``, and whether they do."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers in one value: of each column the lowest bytes, then the next ones, compressed."""
    whole = np.stack(columns)
    planes = whole.view(np.uint8).reshape(*whole.shape, 8).swapaxes(1, 2).tobytes()
    return whole.nbytes.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(values: list[bytes], width: int, kind: type = np.int64) -> np.ndarray:
    """The ``width`` columns of all ``values``, end to end."""
    found = [np.zeros((width, 0), dtype=kind)]
    for value in values:
        planes = pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd", asbytes=True)
        found.append(np.frombuffer(planes, np.uint8).reshape(width, 8, len(planes) // width // 8)
                     .swapaxes(1, 2).copy().view(kind)[..., 0])
    return np.concatenate(found, axis=1)


def deal(by: np.ndarray, parts: int, *columns: np.ndarray) -> dict[int, bytes]:
    """The columns by part, packed; entries with an equal number in ``by`` go to the same part."""
    mixed = (by.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    part = (mixed % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order, ends = np.argsort(part, kind="stable"), np.bincount(part, minlength=parts).cumsum()
    places = np.split(order, ends[:-1])
    return {i: pack(*(c[at] for c in columns)) for i, at in enumerate(places) if len(at)}


def numbers_of(texts: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of ``texts`` end to end, and how many each text has.

    A frequent word is numbered by its place in ``frequent``, any other by its key.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    # What follows the line feed is an empty word, the end token.
    ended = pc.if_else(pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", "\n"))
    split = pc.ascii_split_whitespace(ended)
    words = split.flatten().dictionary_encode()
    keys = np.fromiter(map(key_of, words.dictionary.cast(pa.binary()).to_pylist()), np.int64, len(words.dictionary))
    place, known = find(frequent, keys)
    return np.where(known, place, keys)[words.indices.to_numpy()], pc.list_value_length(split).to_numpy().astype(np.int64)


def numbered(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, most: int = COUNTED, rows: int = 500):
    """``tokens, lengths, ids`` of texts with about ``most`` tokens at a time; ids are the batches' first column."""
    def joined(tokens, lengths, ids):
        return np.concatenate(tokens), np.concatenate(lengths), pa.concat_arrays(ids)

    held, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), rows):
            some = batch.slice(at, rows)
            held.append((*numbers_of(some["text"], frequent), some[0]))
            size += len(held[-1][0])
            if size > most:
                whole, held, size = joined(*zip(*held)), [], 0
                yield whole
    if held:
        yield joined(*zip(*held))


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table``, written to a fresh folder and read again."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@dataclass(frozen=True)
class PairGains:
    """How far the log-probability of a seen pair lies above the one it would have by backing off."""

    factors: np.ndarray     # of pair counts
    histories: np.ndarray   # of frequent words, as are the next
    words: np.ndarray

    def __call__(self, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Of pairs of frequent words, by their keys."""
        return self.logs(n) + self.histories[keys >> WORD_BITS] - self.words[keys & (1 << WORD_BITS) - 1]

    def logs(self, n: np.ndarray) -> np.ndarray:
        return np.log10(self.factors[np.minimum(n, DISCOUNTED + 1)] * n)


@dataclass
class KatzModel:
    """What every task has of the model, and the tables of all counts."""

    tokens: int                 # in training
    distinct: int
    factors: np.ndarray         # of word counts
    held_back: float            # factor of all seen words that leaves mass for unseen ones
    unseen: float               # the mass of unseen words
    frequent: np.ndarray        # keys of the frequent words and the end token, sorted
    counts: np.ndarray          # of these
    parts: int                  # that pairs are dealt into
    words: DataFrame | None = None              # key, n
    pairs: DataFrame | None = None              # of frequent words: key (history << WORD_BITS | word), n
    all_pairs: DataFrame | None = None          # data: history, word, n, and the count of the word if it is rare
    pair_factors: np.ndarray | None = None      # of pair counts
    share_logs: np.ndarray | None = None        # of each history: what a discounted pair count is multiplied by
    weight_logs: np.ndarray | None = None       # backoff weight of each history

    @property
    def end(self) -> int:
        return int(np.searchsorted(self.frequent, key_of(END)))

    def without_tables(self) -> KatzModel:
        return replace(self, words=None, pairs=None, all_pairs=None)

    def word_probability(self, n: np.ndarray) -> np.ndarray:
        """The probability of a word by its count; all unseen words together are one."""
        seen = self.factors[np.minimum(n, DISCOUNTED + 1)] * n * self.held_back / max(1, self.tokens)
        return np.where(n > 0, seen, self.unseen)

    def own_probability(self, words: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The probability of each word, with ``n`` the counts of the rare ones."""
        return self.word_probability(np.where(words >= 0, self.counts[np.maximum(words, 0)], n))

    def pair_gains(self) -> PairGains:
        return PairGains(self.pair_factors, self.share_logs - self.weight_logs,
                         np.log10(self.word_probability(self.counts)))


def fit_katz(texts: DataFrame) -> KatzModel:
    """Fit on all rows of ``texts`` (column ``text``). A null text counts as empty: one end token."""
    words = stored(count_words(texts), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    found = dict(map(tuple, words.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()))
    small = np.arange(DISCOUNTED + 2)
    counts_of = np.array([found.get(r, 0) for r in small.tolist()])
    factors = discounts(counts_of)
    freed = float(((1 - factors) * small * counts_of).sum()) / max(1, tokens)
    least = 1 / (tokens + 1)  # of the mass that unseen words get
    held_back = 1.0 if freed >= least else (1 - least) / (1 - freed)

    often = (F.col("n") >= tokens * 2.0**-WORD_BITS) | (F.col("key") == key_of(END))
    frequent = {key_of(END): 0} | dict(map(tuple, words.where(often).collect()))  # at most 2**20
    keys, counts = np.array(sorted(frequent.items()), dtype=np.int64).T.copy()
    unseen = max(freed, least) if tokens else 1.0
    model = KatzModel(tokens, distinct, factors, held_back, unseen, keys, counts, 1 + tokens // PART, words)

    pairs = stored(count_pairs(texts, model), "word-pairs")
    counts_of = pairs.select(*(F.coalesce(F.sum(F.col("met")[r]), F.lit(0)) for r in small.tolist())).first()
    model.all_pairs, model.pairs = pairs.select("data"), pairs_of_frequent_words(pairs, 0)
    model.pair_factors = discounts(np.array(counts_of))
    sums = np.zeros((2, len(counts)))
    for history, *both in after_histories(model).collect():  # at most one row per frequent word
        sums[:, history] = both
    model.share_logs, model.weight_logs = history_logs(counts, *sums)
    return model


def count_words(texts: DataFrame) -> DataFrame:
    """``key, n`` of all words of ``texts`` and the end token."""
    def count(batches):
        for tokens, *_ in numbered(batches, np.zeros(0, dtype=np.int64)):
            keys, n = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys, "n": n})

    return texts.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, model: KatzModel) -> DataFrame:
    """One row per part: ``data`` as in ``KatzModel.all_pairs``, and ``met``, how many of its pairs have each small count."""
    shared = texts.sparkSession.sparkContext.broadcast((model.frequent, model.end, model.parts))

    def count(batches):
        frequent, _, parts = shared.value
        for tokens, *_ in numbered(batches, frequent):
            before = np.roll(tokens, 1)  # the end token comes before each text's first word
            keys, first, n = np.unique(pair_keys(before, tokens), return_index=True, return_counts=True)
            order = np.argsort(before[first])  # equal words side by side take less room
            before, word, keys, n = before[first[order]], tokens[first[order]], keys[order], n[order]
            dealt = deal(np.where(word < 0, word, np.where(before < 0, before, keys)), parts, before, word, n)
            yield pa.RecordBatch.from_pydict({"part": pa.array(dealt, pa.int32()), "data": [*dealt.values()]})

    def merge(found: pa.Table) -> pa.Table:
        before, word, n = unpack(found["data"].to_pylist(), 3)
        _, first, at = np.unique(pair_keys(before, word), return_index=True, return_inverse=True)
        before, word, n = before[first], word[first], np.bincount(at, n).astype(np.int64)
        # All pairs that end in a rare word are here, so they add up to its count.
        _, at = np.unique(np.minimum(word, 0), return_inverse=True)
        word_n = np.where(word < 0, np.bincount(at, n).astype(np.int64)[at], 0)
        real = np.argsort(before)
        real = real[before[real] != shared.value[1]]
        met = np.bincount(np.minimum(n[real], DISCOUNTED + 2), minlength=DISCOUNTED + 3)[:-1]
        return pa.table({"data": [pack(*(c[real] for c in (before, word, n, word_n)))], "met": [met]})

    return texts.select("text").mapInArrow(count, "part int, data binary").groupBy("part").applyInArrow(
        merge, "data binary, met array<bigint>")


def pairs_of_frequent_words(pairs: DataFrame, least: float) -> DataFrame:
    """``key, n`` of the pairs of two frequent words that were met ``least`` times or more."""
    def choose(batches):
        for batch in batches:
            for data in batch["data"].to_pylist():
                before, word, n, _ = unpack([data], 4)
                chosen = (before >= 0) & (word >= 0) & (n >= least)
                yield pa.RecordBatch.from_pydict({"key": pair_keys(before[chosen], word[chosen]), "n": n[chosen]})

    return pairs.select("data").mapInArrow(choose, "key bigint, n bigint")


def history_logs(counts: np.ndarray, seen: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of histories: what their discounted pair counts are multiplied by, and their backoff weights, as log10."""
    counts = np.maximum(counts, 1)
    share = seen / counts
    most = counts / (counts + 1)  # of a history's mass that its pairs can have
    scale = np.minimum(1, most / np.maximum(share, 1e-300))
    return np.log10(scale / counts), np.log10((1 - share * scale) / np.maximum(1 - alone, 1e-12))


def after_histories(model: KatzModel) -> DataFrame:
    """``history, seen, alone`` of frequent words: over the words seen after each, their discounted pair counts and own probabilities, summed."""
    shared = model.all_pairs.sparkSession.sparkContext.broadcast(model.without_tables())

    def add_up(batches):
        model = shared.value
        size = len(model.counts)
        sums = np.zeros((2, size))
        for batch in batches:
            for data in batch["data"].to_pylist():
                before, *rest = unpack([data], 4)
                word, n, word_n = (c[before >= 0] for c in rest)
                before = before[before >= 0]
                sums[0] += np.bincount(before, model.pair_factors[np.minimum(n, DISCOUNTED + 1)] * n, size)
                sums[1] += np.bincount(before, model.own_probability(word, word_n), size)
        met = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_pydict({"history": met, "seen": sums[0][met], "alone": sums[1][met]})

    return model.all_pairs.mapInArrow(add_up, "history bigint, seen double, alone double").groupBy("history").agg(
        F.sum("seen").alias("seen"), F.sum("alone").alias("alone"))


class PartGains:
    """What having been seen adds to the scores of a text: for the pairs of a part, and for the rare words that begin them."""

    def __init__(self, model: KatzModel, pairs: np.ndarray):
        before, word, n, word_n = pairs
        own = model.own_probability(word, word_n)
        # All pairs that begin with a rare word are here. The frequent ones share one entry, which nothing looks up.
        self.words, at = np.unique(np.minimum(before, 0), return_inverse=True)
        counts = np.bincount(at, n).astype(np.int64)
        share, weight = history_logs(
            counts, np.bincount(at, model.pair_factors[np.minimum(n, DISCOUNTED + 1)] * n), np.bincount(at, own))
        self.word_gains = np.log10(model.word_probability(counts) / model.unseen) + weight
        self.base_gains = np.log10((counts + 0.1) / 0.1)
        gains = model.pair_gains()
        keys = pair_keys(before, word)
        order = np.argsort(keys)
        self.pairs = keys[order]
        self.pair_gains = (gains.logs(n) - np.log10(own) + np.where(
            before >= 0, gains.histories[np.maximum(before, 0)], (share - weight)[at]))[order]

    def of_texts(self, text: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """By text: 0, how many of the rare words are known, and what is added to the base score and the score."""
        place, seen = find(self.pairs, pair_keys(before, word))
        sums = np.zeros((4, text[-1] + 1))
        sums[3] = np.bincount(text[seen], self.pair_gains[place[seen]], sums.shape[1])
        text, before = text[before < 0], before[before < 0]
        place, known = find(self.words, before)
        text, place = text[known], place[known]
        sums[1] = np.bincount(text, minlength=sums.shape[1])
        sums[2] = np.bincount(text, self.base_gains[place], sums.shape[1])
        sums[3] += np.bincount(text, self.word_gains[place], sums.shape[1])
        return sums


def score_texts(docs: DataFrame, model: KatzModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text, ``base_score``
    that of single words with 0.1 added to every count. A null text counts as
    empty (one end token); repeated rows and null ids keep their rows.
    """
    least = model.tokens * 2.0**-WORD_BITS
    frequent_pairs = sorted(map(tuple, pairs_of_frequent_words(model.all_pairs, least).collect()))  # at most 2**20
    pairs, n = np.array(frequent_pairs or np.zeros((0, 2)), dtype=np.int64).reshape(-1, 2).T.copy()
    shared = docs.sparkSession.sparkContext.broadcast((model.without_tables(), pairs, model.pair_gains()(pairs, n)))
    kind = docs.schema[id_col].dataType.simpleString()
    # A row is the pairs of a part (no texts), the lookups that many texts have in a part, or what is known of these texts (with ids).
    schema = f"part int, texts bigint, ids array<{kind}>, data binary"

    def deal_pairs(batches):
        parts = shared.value[0].parts
        for batch in batches:
            for data in batch["data"].to_pylist():
                before, word, *counts = unpack([data], 4)
                dealt = deal(np.where(before < 0, before, pair_keys(before, word)), parts, before, word, *counts)
                yield pa.RecordBatch.from_pydict({"part": pa.array(dealt, pa.int32()), "data": [*dealt.values()]})

    def look_up(batches):
        model, pairs, gains = shared.value
        # The last entry of each array stands for all rare words.
        smoothed = np.log10(np.append(model.counts + 0.1, 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
        word_logs = np.log10(np.append(model.word_probability(model.counts), model.unseen))
        seen = np.append(model.counts > 0, False)
        for i, (tokens, lengths, ids) in enumerate(numbered(batches, model.frequent, SCORED)):
            before, known, starts = np.roll(tokens, 1), np.maximum(tokens, -1), lengths.cumsum() - lengths
            after, logs = before != model.end, word_logs[known]
            weighted = after & (before >= 0)
            logs[weighted] += model.weight_logs[before[weighted]]
            keys = pair_keys(before, tokens)
            place, hit = find(pairs, keys)
            hit &= after
            logs[hit] += gains[place[hit]]
            texts = TaskContext.get().partitionId() << 32 | i
            sums = np.stack([lengths, *(np.add.reduceat(x, starts, dtype=float) for x in (seen[known], smoothed[known], logs))])
            open_ = after & ~hit
            text, before, word = np.repeat(np.arange(len(lengths)), lengths)[open_], before[open_], tokens[open_]
            dealt = deal(np.where(before < 0, before, keys[open_]), model.parts, text, before, word)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([texts % model.parts, *dealt], pa.int32()), "texts": [texts] * (1 + len(dealt)),
                "ids": pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * (1 + len(dealt)), pa.int32()), ids),
                "data": [pack(*sums), *dealt.values()]})

    def answer(found: pa.Table) -> pa.Table:
        counted = pc.is_null(found["texts"])
        part = PartGains(shared.value[0], unpack(found.filter(counted)["data"].to_pylist(), 4))
        asked = found.filter(pc.invert(counted)).select(["texts", "ids", "data"])
        data = [value if own else pack(*part.of_texts(*unpack([value], 3))) for value, own in zip(
            asked["data"].to_pylist(), pc.greater(pc.list_value_length(asked["ids"]), 0).to_pylist())]
        return asked.set_column(2, "data", pa.array(data, pa.binary()))

    def add_up(found: pa.Table) -> pa.Table:
        ids = pc.list_flatten(found["ids"])
        sums = np.zeros((4, len(ids)))
        for value in found["data"].to_pylist():
            some = unpack([value], 4, np.float64)
            sums[:, :some.shape[1]] += some
        return pa.table({"id": ids, "n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64),
                         "base_score": sums[2], "score": sums[3]})

    counts = model.all_pairs.mapInArrow(deal_pairs, "part int, data binary")
    lookups = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(look_up, schema)
    return lookups.unionByName(counts, allowMissingColumns=True).groupBy("part").applyInArrow(
        answer, schema.removeprefix("part int, ")).groupBy("texts").applyInArrow(
        add_up, f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double"
    ).withColumnRenamed("id", id_col)
