"""Merge rounds against the sentencepiece library. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from postclusters.llm.merge_rounds import MergeRounds, encode_pieces

ALPHABETS = ["ab  \n\t\r▁é’'s 12ΣİßǅẞÀ.,-漢😀\x1c\0 <0x41></s>", "a", "ab", "aeiou", "thesraontil", "-= \n",
             "ABCDEFabcdef0123456789+/=", "的是不我一有大在人"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_decoded_texts_match_the_library(path):
    """Short texts of many kinds, and long stretches without spaces, where several pairs merge in a round."""
    rng = random.Random(8)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [library.id_to_piece(i).replace("▁", "") for i in range(259, 32_000)]
    texts = [None, "", " ", "\n", " a", "a ", "  ", "<s>"]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, most))) for letters in ALPHABETS for most in (4, 20, 70, 400)
              for _ in range(30)]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(500)]
    texts += ["".join(rng.choices("thesraontil", k=100_000)), "word " * 50_000]
    ids, decoded = MergeRounds(open(path, "rb").read()).encode(texts)
    expected = [library.encode(t or "", add_eos=True) for t in texts]
    assert [np.frombuffer(i, "<i4").tolist() for i in ids] == expected
    assert decoded == [*map(library.decode, expected)]


def test_rows_are_kept_as_they_are(spark, path):
    rows = [(1, "a text", "x", 5), (1, "a text", "x", 5), (None, None, None, None), (3, "", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, token_ids int")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = Counter((i, tuple(library.encode(t or "", add_eos=True)), t or "") for i, t, *_ in rows)
    assert Counter((r[0], tuple(r[1]), r[2]) for r in encode_pieces(docs, path).collect()) == expected
    assert encode_pieces(docs.limit(0), path).count() == 0
