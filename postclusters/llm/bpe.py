"""Exact byte-pair encoding by dynamic programming over prefixes.

Every prefix of a word has exactly one last token in its BPE encoding. That
token ends at the prefix's end, and the token before it is the last token of a
shorter prefix with which it is compatible: running the merges over the two
tokens' symbols together leaves the border between them standing. One pass of
a suffix-matching automaton over the word lists the vocabulary entries that
end at each position; the first compatible one is stored, and the ids are read
off the back-pointers. No merge is ever run on a text.

Words are cut out by the tokenizer file's own rules (Unicode NFC, lower case,
white space dropped, one symbol per UTF-8 byte, the last one marked as the end
of the word) and each distinct word is encoded once per worker.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from postclusters.llm.pieces import read_file

END = 256       # added to the last byte of a word
NEVER = 1 << 40  # a merge rank beyond all ranks

# Scripts that newer Unicode versions still extend, and four controls that Python takes for
# white space: texts with these go through the tokenizer library's own word rules.
SPECIAL_CARE = re.compile("[^\\x00-\\x1b\\x20-\\u052f\\u1e00-\\u206f]")

# Encoded words one worker keeps, twice: when the newer half is full, it replaces the older one.
REMEMBERED = 300_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixBpe:
    """Encoder for a tokenizer file with word-end marks. Sent to workers as the file's bytes."""

    def __init__(self, file: bytes):
        self.file = file

    def __getstate__(self) -> dict:
        return {"file": self.file}

    @cached_property
    def config(self) -> dict:
        return json.loads(self.file)

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Pair of token ids to the rank of the merge that joins them."""
        vocab = self.config["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in self.config["model"]["merges"])
        return {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}

    @cached_property
    def parts(self) -> dict[int, tuple[int, int, int]]:
        """Token id to the two tokens it was merged from and the merge's rank."""
        vocab = self.config["model"]["vocab"]
        names = {i: t for t, i in vocab.items()}
        made: dict[int, tuple[int, int, int]] = {}
        for (a, b), rank in self.merges.items():
            made.setdefault(vocab[names[a] + names[b]], (a, b, rank))
        return made

    @cached_property
    def edges(self) -> tuple[dict, dict]:
        return {}, {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge (0 left, 1 right) of ``token`` while it is merged,
        each with the rank of the merge that uses it up."""
        if (chain := self.edges[side].get(token)) is None:
            chain = self.edges[side][token] = [(token, NEVER)]
            while made := self.parts.get(chain[-1][0]):
                chain.append((made[side], made[2]))
        return chain

    def border_stands(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether no merge of a rank under ``before`` joins symbols of ``a`` and ``b``.

        Merges run in rank order and from the left, so a merge across the
        border comes first if its rank is below that of the merge that uses up
        its left token, and not above that of the one using up its right token.
        """
        merges = self.merges
        for left, left_used in self.edge(a, 1):
            for right, right_used in self.edge(b, 0):
                rank = merges.get((left, right), NEVER)
                if rank < before and rank < left_used and rank <= right_used:
                    return False
        return True

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Matches every token that can occur in an encoding, at each end position."""
        of = byte_symbols()
        reachable: dict[int, bool] = {}
        found = ahocorasick.Automaton()
        suffix = self.config["model"]["end_of_word_suffix"]
        for name, token in sorted(self.config["model"]["vocab"].items(), key=lambda x: x[1]):
            if token in self.parts:
                a, b, rank = self.parts[token]
                reachable[token] = reachable[a] and reachable[b] and self.border_stands(a, b, rank)
            else:
                reachable[token] = True
            last = name.endswith(suffix)
            symbols = [of[c] for c in (name[: -len(suffix)] if last else name)]
            if reachable[token] and symbols:
                symbols[-1] += END * last
                found.add_word("".join(map(chr, symbols)), (token, len(symbols)))
        found.make_automaton()
        return found

    @cached_property
    def names(self) -> dict[int, str]:
        return {i: t for t, i in self.config["model"]["vocab"].items()}

    @cached_property
    def compatible(self) -> dict[tuple[int, int], bool]:
        return {}

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, from the last token stored for each of its prefixes."""
        symbols = word.encode().decode("latin-1")
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + END)
        last, begins = [-1] * (len(symbols) + 1), [0] * (len(symbols) + 1)
        compatible = self.compatible
        for end, (token, length) in self.automaton.iter(symbols):
            end += 1
            if last[end] >= 0:
                continue
            if length < end:
                before = last[end - length]
                if before < 0:
                    continue
                pair = before << 32 | token
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) > 1_000_000:
                        compatible.clear()
                    fits = compatible[pair] = self.border_stands(before, token)
                if not fits:
                    continue
            last[end], begins[end] = token, end - length
        ids, at = [], len(symbols)
        while at:
            ids.append(last[at])
            at = begins[at]
        return ids[::-1]

    @cached_property
    def special(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self.config["added_tokens"]}

    @cached_property
    def special_finder(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.special)) or "(?!)")

    @cached_property
    def word_finder(self):
        return regex.compile(self.config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    @cached_property
    def splitter(self) -> Tokenizer:
        return Tokenizer.from_str(self.file.decode())

    def chunks(self, text: str) -> list[str]:
        """A text without special tokens, normalized and cut at white space."""
        if text.isascii():
            return text.lower().split()
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split()  # no final sigma

    def words(self, text: str) -> list[str]:
        """The words of a text under the tokenizer library's own Unicode tables."""
        split = self.splitter.pre_tokenizer.pre_tokenize_str(self.splitter.normalizer.normalize_str(text))
        of = byte_symbols()
        return [bytes(map(of.__getitem__, word)).decode() for word, _ in split]

    @cached_property
    def known(self) -> list[dict[str, tuple[bytes, str]]]:
        """Encoded stretches without white space, the newer and the older ones."""
        return [{}, {}]

    def encode_words(self, words: list[str]) -> tuple[bytes, str]:
        tokens = [t for word in words for t in self.encode_word(word)]
        return np.array(tokens, dtype="<u4").tobytes(), " ".join(map(self.names.__getitem__, tokens))

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """Ids of a whole text as little-endian unsigned 32-bit integers, and the decoded text."""
        text, at, out = text or "", 0, []
        for special in [*self.special_finder.finditer(text), None]:
            part = text[at : special.start() if special else None]
            if SPECIAL_CARE.search(part):
                out.append(self.encode_words(self.words(part)))
            else:
                newer, older = self.known
                for chunk in self.chunks(part):
                    if (coded := newer.get(chunk)) is None:
                        if (coded := older.get(chunk)) is None:
                            coded = self.encode_words(self.word_finder.findall(chunk))
                        newer[chunk] = coded
                    out.append(coded)
                if len(newer) > REMEMBERED:
                    self.known[:] = {}, newer
            if special:
                out.append((np.array([self.special[special[0]]], dtype="<u4").tobytes(), special[0]))
                at = special.end()
        return b"".join([ids for ids, _ in out]), " ".join([decoded for ids, decoded in out if ids])


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``token_ids`` and the ``decoded`` text.

    ``token_ids`` is binary: little-endian unsigned 32-bit integers.
    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names. A null text counts as empty (no ids, empty decoded
    text); special tokens written in a text become their ids; repeated rows
    and null ids each keep their row; other columns are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = docs.sparkSession.sparkContext.broadcast(PrefixBpe(read_file(path)))

    def encode(batches):
        bpe = encoder.value
        for batch in batches:
            # A slice at a time, so that long texts don't add up.
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                out = [bpe.encode(t) for t in rows["text"]]
                yield pd.DataFrame({"id": rows["id"].values, "token_ids": [x[0] for x in out],
                                    "decoded": [x[1] for x in out]})

    kind = docs.schema[id_col].dataType.simpleString()
    encoded = (docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
               .mapInPandas(encode, f"id {kind}, token_ids binary, decoded string"))
    return encoded.withColumnRenamed("id", id_col)
