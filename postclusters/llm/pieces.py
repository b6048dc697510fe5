"""Token counts of whole texts under a sentencepiece model.

A text is cut into pre-tokens that no vocabulary piece can span, so its token
count is the sum of their pieces. Each Python worker runs the model once per
distinct pre-token it meets, for many texts in one call, and keeps the count;
the token ids of a text never exist.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

MARK = "▁"  # how sentencepiece writes a space

# Pre-tokens one worker remembers; beyond it the memory is emptied and refilled.
REMEMBERED = 600_000
CHARACTERS = 100_000  # of the texts whose new pre-tokens go to the model in one call

runs = re.compile(r"\n[^ \n]*| +[^ \n]*").findall


class PieceCounter:
    """Counts a model's pieces per pre-token. Sent to workers as the model file's bytes.

    The model must leave its input unchanged apart from spaces (identity
    normalizer, one space put in front), as byte-fallback BPE models do.
    """

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def known(self) -> dict[str, int]:
        return {"": 1}

    @cached_property
    def separable(self) -> bool:
        """Whether no piece spans a line feed or the start of a run of spaces."""
        p = self.processor
        pieces = [p.id_to_piece(i) for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_byte(i))]
        return not any(len(x) > 1 and "\n" in x or re.search(f"[^{MARK}]{MARK}", x) for x in pieces)

    def pretokens(self, text: str) -> list[str]:
        """A text in parts that no piece spans: each begins with a line feed or a space, which is left out."""
        if not self.separable:
            return [text]
        if "  " in text or " \n" in text or text[0] == " ":
            return [t[t[0] == " " :] for t in runs(" " + text)]
        return text.replace("\n", " \n").split(" ")

    def counts(self, texts: list[str | None]) -> list[int]:
        """The pieces of each text. The model is called once, for all pre-tokens of the texts that are not known yet."""
        parts = [self.pretokens(t.replace(MARK, " ")) if t else [] for t in texts]
        distinct = set().union(*parts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.known[""] = 1
        # Those of these texts alone make a small table, which is faster to read than all known ones.
        pieces = dict(zip(distinct, map(self.known.get, distinct)))
        if new := [t for t, n in pieces.items() if n is None]:
            # The model puts a space in front of its input, which is one piece too many before a line feed.
            encoded = self.processor.encode(new, num_threads=1)
            found = {t: len(ids) - (t[0] == "\n" and self.separable) for t, ids in zip(new, encoded)}
            self.known.update(found)
            pieces.update(found)
        return [sum(map(pieces.__getitem__, part)) for part in parts]


def groups(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in lists that end once they hold ``CHARACTERS``."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= CHARACTERS:
            yield group
            group, size = [], 0
    yield group


def read_file(path: str) -> bytes:
    """A tokenizer file of the machine that plans the job; workers receive its content."""
    with open(path, "rb") as f:
        return f.read()


def count_pieces(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names. A null text counts as empty (0 bytes, 0 tokens);
    repeated rows and null ids each keep their row; other columns are ignored.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(PieceCounter(read_file(path)))

    def count(batches):
        pieces = counter.value
        for batch in batches:
            texts = batch["text"]
            yield pd.DataFrame({
                "id": batch["id"],
                "n_bytes": [len(t.encode()) if t else 0 for t in texts],
                "n_tokens": [n for group in groups(texts) for n in pieces.counts(group)],
            })

    kind = docs.schema[id_col].dataType.simpleString()
    counted = (docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
               .mapInPandas(count, f"id {kind}, n_bytes bigint, n_tokens bigint"))
    return counted.withColumnRenamed("id", id_col)
