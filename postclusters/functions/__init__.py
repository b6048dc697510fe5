"""Column expressions shared by the jobs: line grammar, language lookup,
seed hashing and report formatting. All are built-in Spark SQL functions,
so they run inside whole-stage code generation."""

from postclusters.functions.columns import (
    INT64_PATTERN,
    integer_field,
    is_integer_text,
    language_index,
    language_name,
    report_line,
    score_bucket,
    seed_rank_key,
    slot_hash,
)

__all__ = [
    "INT64_PATTERN",
    "integer_field",
    "is_integer_text",
    "language_index",
    "language_name",
    "report_line",
    "score_bucket",
    "seed_rank_key",
    "slot_hash",
]
