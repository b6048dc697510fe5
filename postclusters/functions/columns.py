"""Column expressions used by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field of a dump line: optional sign, then ASCII digits only.
# \z anchors at the very end: Java's $ would also accept a trailing line break.
INT64_PATTERN = r"^[+-]?[0-9]+\z"


def is_integer_text(field: Column) -> Column:
    """True when ``field`` is an optionally signed run of ASCII digits."""
    return field.rlike(INT64_PATTERN)


def integer_field(field: Column, bits: int) -> Column:
    """The field as an integer, or NULL when it breaks the grammar or the range.

    Spark's cast would trim spaces and accept other forms, so the text is
    checked against the grammar first; ``try_cast`` then rejects overflow.
    """
    target = "int" if bits == 32 else "bigint"
    return F.when(is_integer_text(field), field.try_cast(target))


def language_index(tag: Column, languages: Sequence[str]) -> Column:
    """Index of ``tag`` in ``languages``: whole, case-sensitive match; NULL if none."""
    pairs = [x for i, name in enumerate(languages) for x in (F.lit(name), F.lit(i))]
    return F.try_element_at(F.create_map(*pairs), tag)


def language_name(x: Column, languages: Sequence[str], lang_spread: int) -> Column:
    """Language of a point's x coordinate: entry ``x div lang_spread`` of the list."""
    names = F.array(*[F.lit(n) for n in languages])
    return F.try_element_at(names, (F.floor(x / F.lit(lang_spread)) + 1).cast("int"))


def seed_rank_key(seed: int, x: Column, question_id: Column) -> Column:
    """Hash order of a language's vectors: lower-case hex MD5 of 'seed:x:question_id'."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), x.cast("string"), question_id.cast("string")))


def slot_hash(seed: int, x: Column, slot: Column) -> Column:
    """First eight hex digits of MD5 of 'seed:x:slot:s', read as an unsigned integer."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), x.cast("string"), F.lit("slot"), slot.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def score_bucket(y: Column) -> Column:
    """Power-of-two bucket of a non-negative score: 0 for 0, else b with 2^(b-1) <= y < 2^b.

    For y >= 1 that b is the bit length of y, the length of its binary form.
    """
    return F.when(y <= 0, F.lit(0)).otherwise(F.length(F.bin(y)).cast("int"))


def report_line(median_score: Column, language: Column, cluster_size: Column) -> Column:
    """One fixed-width report line: median in 7, two spaces, language in 17, a space, size in 7."""
    return F.format_string("%7d  %-17s %7d", median_score, language, cluster_size)
