"""Licence notices in texts, found through a positional index of rare words.

Each notice is posted under its rarest words, by document frequencies over all
texts. Where a text has such a word, the notice's possible start follows from
the word's place in it. Another rare word must stand at the same relative
position, and then the notice's key phrase is verified word by word.

Short notices must stand as they are. Copies of whole licence texts can be
changed or cut short, so their words may be shifted by up to ``SHIFT`` places,
and ``LEAST_SHARE`` of the words will do. Only DataFrame functions run on the texts.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from postclusters.llm.license_texts import TEXTS

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """A notice's label, its words, and the phrase in it that must be there in full."""

    label: str
    words: str
    key: str


# Phrases every place of which is counted.
PHRASES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)

# Wordings of common licences, from their published texts.
NOTICES = (
    Notice("apache-2.0", "apache license version 2 0", "apache license version 2 0"),
    Notice("mit", "mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("gpl-3.0", "general public license version 3", "general public license version 3"),
    Notice("gpl-2.0", "general public license version 2", "general public license version 2"),
    Notice("lgpl", "lesser general public license", "lesser general public license"),
    Notice("agpl", "affero general public license", "affero general public license"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose",
           "permission to use copy modify and or distribute"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa", "cc by sa"),
    Notice("public-domain", "released into the public domain", "into the public domain"),
)

ANCHORS = 6          # rare words under which a whole licence text is posted
ANCHOR_LETTERS = 8   # least length of such a word; shorter ones are seldom rare
SHIFT = 30           # places by which words of a changed copy may be shifted
LEAST_SHARE = 0.4    # of a licence text's different words that a copy has

INDEX = ("map<string, array<struct<label: string, base: boolean, place: int, words: array<string>, "
         "second: string, apart: int, key: array<string>, key_place: int>>>")

TEXT_INDEX = ("map<string, array<struct<label: string, place: int, others: array<struct<word: string, place: int>>, "
              "words: array<string>, size: int, key: array<string>, key_place: int>>>")


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for a null text."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(WORD), F.lit(0))


def rare_word_index(texts: DataFrame) -> tuple[dict[str, list[dict]], dict[str, list[dict]]]:
    """Postings of short notices and of whole licence texts under their rarest words over ``texts`` (column ``words``)."""
    whole = [(label, key.split(), re.findall(WORD, text.lower())) for label, key, text in TEXTS]
    long_words = {w for *_, words in whole for w in words if len(w) >= ANCHOR_LETTERS}
    vocabulary = sorted(long_words | {w for notice in PHRASES + NOTICES for w in notice.words.split()})
    present = F.array_intersect(F.array(*map(F.lit, vocabulary)), F.col("words"))
    frequency = {r["word"]: r["count"] for r in
                 texts.select(F.explode(present).alias("word")).groupBy("word").count().collect()}  # of the vocabulary
    index: dict[str, list[dict]] = {}
    for notice in PHRASES + NOTICES:
        words, key = notice.words.split(), notice.key.split()
        rare, second = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))[:2]
        index.setdefault(rare, []).append({
            "label": notice.label, "base": notice in PHRASES, "place": words.index(rare), "words": words,
            "second": second, "apart": words.index(second), "key": key,
            "key_place": place_of(key, words)})
    text_index: dict[str, list[dict]] = {}
    for label, key, words in whole:
        anchors = sorted(long_words & set(words), key=lambda w: (frequency.get(w, 0), w))[:ANCHORS]
        for rare in anchors:
            text_index.setdefault(rare, []).append({
                "label": label, "place": words.index(rare), "words": sorted(set(words)), "size": len(words),
                "others": [{"word": w, "place": words.index(w)} for w in anchors if w != rare],
                "key": key, "key_place": place_of(key, words)})
    return index, text_index


def place_of(key: list[str], words: list[str]) -> int:
    return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words`` and ``matches``, the licence notices in the whole text.

    A match has ``label``, ``base`` (one of the counted phrases), ``start`` (its
    first word's number, from 0) and ``share`` (of the notice's words that stand
    where they should). A null or empty text has no words and no matches;
    repeated rows and null ids keep their rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    postings, text_postings = rare_word_index(texts)
    index = F.from_json(F.lit(json.dumps(postings)), INDEX)
    text_index = F.from_json(F.lit(json.dumps(text_postings)), TEXT_INDEX)
    words = F.col("words")
    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*{*postings, *text_postings}), i)), lambda i: i.isNotNull())
    word_at = lambda i: F.get(words, i)
    has = lambda start, i, word: F.coalesce(word_at(start + i) == word, F.lit(False))

    def candidate(i: Column) -> Column:
        def stands(posting: Column) -> Column:
            start = i - posting["place"]
            key_start = start + posting["key_place"]
            return (start >= 0) & has(start, posting["apart"], posting["second"]) & (
                F.slice(words, F.greatest(key_start, F.lit(0)) + 1, F.size(posting["key"])) == posting["key"])

        def match(posting: Column) -> Column:
            start = i - posting["place"]
            fitting = F.filter(posting["words"], lambda w, j: has(start, j, w))
            return F.struct(posting["label"].alias("label"), posting["base"].alias("base"), start.alias("start"),
                            (F.size(fitting) / F.size(posting["words"])).alias("share"))

        return F.transform(F.filter(F.coalesce(index[word_at(i)], F.array()), stands), match)

    def around(start: Column, size: Column) -> Column:
        """The words from SHIFT places before ``start`` to as many after the next ``size``."""
        first = F.greatest(start - SHIFT, F.lit(0))
        return F.slice(words, first + 1, F.greatest(start + size + SHIFT - first, F.lit(0)))

    def copies(i: Column) -> Column:
        """Copies of whole licence texts; each rare word of a copy finds it at the same start, that of its key."""
        def copy(posting: Column) -> Column:
            expected = i - posting["place"] + posting["key_place"]
            near = F.sequence(F.greatest(expected - SHIFT, F.lit(0)), F.greatest(expected + SHIFT, F.lit(0)))
            keys = F.filter(near, lambda at: F.slice(words, at + 1, F.size(posting["key"])) == posting["key"])
            start = F.get(keys, F.lit(0)) - posting["key_place"]
            met = F.size(F.array_intersect(posting["words"], around(start, posting["size"])))
            return F.struct(posting["label"].alias("label"), F.lit(False).alias("base"),
                            F.greatest(start, F.lit(0)).alias("start"), (met / F.size(posting["words"])).alias("share"))

        def supported(posting: Column) -> Column:
            return F.exists(posting["others"], lambda other: F.array_contains(
                around(i - posting["place"] + other["place"], F.lit(1)), other["word"]))

        found = F.transform(F.filter(F.coalesce(text_index[word_at(i)], F.array()), supported), copy)
        return F.filter(found, lambda m: m["start"].isNotNull() & (m["share"] >= LEAST_SHARE))

    placed = texts.select("id", "words", places.alias("places"))
    return placed.select(F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"),
                         F.concat(F.flatten(F.transform("places", candidate)),
                                  F.array_distinct(F.flatten(F.transform("places", copies)))).alias("matches"))
