"""Encoding and decoding with a sentencepiece BPE model in vectorised merge rounds.

The characters of many words lie end to end in one array. Every neighbouring
pair that spells a piece has that piece's rank. In each round every word finds
its smallest rank and merges the leftmost pair that has it, all words at once;
then the array closes its gaps, and words without any pair left drop out. The
merges of a word happen in the order in which the library makes them.

One merge a round would be slow for long stretches without spaces. There,
every pair merges that comes first among all pairs within ``reach``: that is
twice the length of the longest piece, so no earlier merge can grow up to it.
"""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from postclusters.llm.pieces import MARK, PieceCounter, read_file

NO_PAIR = np.iinfo(np.int64).max
GONE = -1                    # in place of a symbol that was merged into the one before it
BYTE = 1 << 24               # added to the code of a character that is in no piece
LETTERS = 2_000_000          # characters of texts that are encoded together
REMEMBERED = 24_000_000      # characters of words whose ids one worker keeps


class MergeRounds:
    """Encoder for a BPE model that leaves text unchanged but for spaces. Sent to workers as the model file's bytes."""

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def cutter(self) -> PieceCounter:
        return PieceCounter(self.model)

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return self.cutter.processor

    @cached_property
    def spelling(self) -> list[bytes]:
        """What each id stands for in decoded text."""
        p = self.processor
        return [b"" if p.is_control(i) else bytes([int(p.id_to_piece(i)[1:-1], 16)]) if p.is_byte(i)
                else p.id_to_piece(i).replace(MARK, " ").encode() for i in range(p.get_piece_size())]

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype="<i4")

    @cached_property
    def symbols(self) -> dict[str, int]:
        """Every piece and every character of one, by number: a piece's id, or above all ids."""
        p = self.processor
        found = {p.id_to_piece(i): i for i in range(p.get_piece_size())
                 if not (p.is_control(i) or p.is_byte(i) or p.is_unknown(i))}
        for character in sorted(set("".join(found)) - found.keys()):
            found[character] = BYTE + ord(character)
        return found

    @cached_property
    def characters(self) -> np.ndarray:
        """The symbol of each character by its code."""
        numbers = np.arange(BYTE, BYTE + 0x110000, dtype=np.int64)
        for text, number in self.symbols.items():
            if len(text) == 1:
                numbers[ord(text)] = number
        return numbers

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of symbols that spell a piece, in order, with the piece's rank and id."""
        symbols, p = self.symbols, self.processor
        pieces = [(text, i) for text, i in symbols.items() if i < BYTE and len(text) > 1]
        ranks = {score: rank for rank, score in enumerate(sorted({p.get_score(i) for _, i in pieces}, reverse=True))}
        found = sorted((symbols[text[:cut]] << 32 | symbols[text[cut:]], ranks[p.get_score(i)], i)
                       for text, i in pieces for cut in range(1, len(text))
                       if text[:cut] in symbols and text[cut:] in symbols)
        keys, rank, piece = np.array(found or np.zeros((0, 3)), dtype=np.int64).T.copy()
        return keys, rank, piece

    @cached_property
    def reach(self) -> int:
        return 2 * max(map(len, self.symbols))

    def keys(self, symbols: np.ndarray, word: np.ndarray, place: np.ndarray, at: np.ndarray) -> np.ndarray:
        """When the pairs that begin at ``at`` are due: by rank, then by place."""
        keys, rank, _ = self.pairs
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        whole = (keys[found] == pair) & (word[at] == word[after]) & (after > at)
        return np.where(whole, rank[found] << 40 | place[at], NO_PAIR)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The symbols of all words after their last merge, with GONE where one was merged away."""
        out = np.full(len(symbols), GONE)
        word, place = np.repeat(np.arange(len(lengths)), lengths), np.arange(len(symbols))
        due = self.keys(symbols, word, place, place)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            first = np.repeat(np.minimum.reduceat(due, starts), sizes)
            open_ = first != NO_PAIR
            if not open_.all():
                out[place[~open_]] = symbols[~open_]
                symbols, word, place, due = symbols[open_], word[open_], place[open_], due[open_]
                continue
            long = np.repeat(sizes > self.reach, sizes)
            if long.any():
                near = np.pad(due[long], self.reach, constant_values=NO_PAIR)
                first[long] = sliding_window_view(near, 2 * self.reach + 1).min(1)
            at = np.flatnonzero((due == first) & (due != NO_PAIR))
            keys, _, piece = self.pairs
            symbols[at] = piece[np.searchsorted(keys, symbols[at] << 32 | symbols[at + 1])]
            kept = np.ones(len(symbols), dtype=bool)
            kept[at + 1] = False
            symbols, word, place, due = symbols[kept], word[kept], place[kept], due[kept]
            at = at - np.arange(len(at))
            changed = np.concatenate([at, np.maximum(at - 1, 0)])
            due[changed] = self.keys(symbols, word, place, changed)
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and where each word ends.

        A word is a text without its first space, or one that begins with a line feed.
        """
        front = ["" if w[:1] == "\n" and self.cutter.separable else MARK for w in words]
        spelled = [f + w.replace(" ", MARK) for f, w in zip(front, words)]
        codes = np.frombuffer("".join(spelled).encode("utf-32-le"), dtype="<u4")
        lengths = np.array([*map(len, spelled)])
        merged = self.merge(self.characters[codes], lengths)
        ends = np.add.reduceat(merged != GONE, lengths.cumsum() - lengths).cumsum()
        ids = merged[merged != GONE]
        unknown = np.flatnonzero(ids >= BYTE)
        if len(unknown):  # characters that are no piece are spelled in bytes
            spelled_out = [self.byte_ids[[*chr(c - BYTE).encode()]] for c in ids[unknown].tolist()]
            extra = np.zeros(len(ids), dtype=np.int64)
            extra[unknown] = [len(x) - 1 for x in spelled_out]
            ends += extra.cumsum()[ends - 1]
            wide = np.repeat(ids, extra + 1)
            wide[wide >= BYTE] = np.concatenate(spelled_out)
            ids = wide
        return ids.astype("<i4"), ends

    @cached_property
    def known(self) -> tuple[dict[str, bytes], dict[str, bytes]]:
        """The ids of words, and what these decode to."""
        return {}, {}

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[str]]:
        """Of each text the ids, with an end id, as little-endian 32-bit integers, and the decoded text."""
        cut = [self.cutter.pretokens(t.replace(MARK, " ")) if t else [] for t in texts]
        ids, decoded = self.known
        new = [w for w in {w for words in cut for w in words} if w not in ids]
        if new:
            if self.held > REMEMBERED:
                ids.clear()
                decoded.clear()
                self.held = 0
                new = [*{w for words in cut for w in words}]
            self.held += sum(map(len, new)) + 16 * len(new)
            found, ends = self.encode_words(new)
            spelled = [*map(self.spelling.__getitem__, found.tolist())]
            letters = np.cumsum([*map(len, spelled)])[ends - 1].tolist()
            found, spelled = found.tobytes(), b"".join(spelled)
            for w, a, b, c, d in zip(new, [0, *ends.tolist()], ends.tolist(), [0, *letters], letters):
                ids[w] = found[4 * a : 4 * b]
                decoded[w] = spelled[c:d]
        end = np.array([self.processor.eos_id()], dtype="<i4").tobytes()
        # The library decodes without the space that it puts in front of a text.
        return ([b"".join(map(ids.__getitem__, words)) + end for words in cut],
                [b"".join(map(decoded.__getitem__, words))[1:].decode(errors="replace") for words in cut])

    held = 0


def slices(texts: pa.Array):
    """Where to cut a batch so that each part has about LETTERS characters."""
    sizes = np.array([len(t) if t else 0 for t in texts.to_pylist()]).cumsum()
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + LETTERS)))
        yield at, end
        at = end


def encode_pieces(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``token_ids`` (the whole text's, and an end id) and the ``decoded`` text.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names. A null text counts as empty: the end id alone, and an
    empty decoded text. Repeated rows and null ids each keep their row; other
    columns are ignored, whatever their names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = docs.sparkSession.sparkContext.broadcast(MergeRounds(read_file(path)))

    def encode(batches):
        for batch in batches:
            for at, end in slices(batch.column("text")):
                part = batch.slice(at, end - at)
                ids, decoded = encoder.value.encode(part.column("text").to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype("int32")
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(offsets, values), pa.array(decoded, pa.string())],
                    names=["id", "token_ids", "decoded"])

    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("token_ids", ArrayType(IntegerType())),
                         StructField("decoded", StringType())])
    return docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInArrow(encode, schema).withColumnRenamed(
        "id", id_col)
