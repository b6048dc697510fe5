"""Dump files: scanning lines, the six-field line grammar, quarantine,
ingestion into a typed table and export back to lines.

A dump line is ``<postTypeId>,<id>,[<acceptedAnswer>],[<parentId>],<score>,[<tag>]``
with no header and no quoting. Lines are split on every comma; fields after
the sixth are ignored. Invalid lines are never dropped silently: they are
set aside with the first grammar rule they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postclusters.functions import integer_field
from postclusters.session import broadcast_if_small

# Quarantine reasons, in the order the rules are checked.
LINE_REASONS = (
    "too_few_fields",
    "bad_posting_type",
    "bad_id",
    "bad_accepted_answer_id",
    "bad_parent_id",
    "bad_score",
)

LOADED_SCHEMA = ("posting_type int, id bigint, accepted_answer_id bigint, parent_id bigint, score int, tag string, "
                 "source_file string, line_no bigint, value string, reason string, kind string")
BROADCAST_SPLITS = 1_000_000  # some 200 MB; as many splits of 128 MB hold 128 TB
COMPRESSED = r"\.(gz|bz2|deflate|snappy|lz4|zst|zstd)$"  # endings by which text files are unpacked
POSTING_COLUMNS = ["posting_type", "id", "accepted_answer_id", "parent_id", "score", "tag"]


def scan_posting_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path`` as UTF-8 lines: ``value, source_file, line_no``.

    Only ``\\n`` ends a line, so a trailing carriage return stays in the value.
    Line numbers are exact for files of any size: a first pass counts the rows
    of each file split and sums them over the earlier splits of the same file.
    Each row then looks up its split's offset where it is read, so lines are
    never shuffled. When the folder is laid out as ``source_file=<name>``
    partitions, that name is the source file.

    Spark's reader leaves out a byte-order mark at the start of a file. It is
    put back where an uncompressed file is longer than its lines by exactly
    that mark; in compressed files it stays out.

    The files and the session's split size must not change between this call
    and the reading of its result, which fails otherwise.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    has_partition_name = "source_file" in raw.columns
    located = raw.select(
        "value",
        (F.col("source_file") if has_partition_name else F.col("_metadata.file_name")).cast("string").alias("source_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_size"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    offsets = split_offsets(located)
    place = F.col("_pos") - F.col("_first")
    line_no = F.when((place >= 0) & (place < F.col("_rows")), F.col("_offset") + place + 1).otherwise(
        F.raise_error(F.lit("files or split size changed while dump files were scanned")).cast("long"))
    return (
        located.join(offsets, ["_path", "_block"], "left")
        .select(
            F.when(F.col("_marked") & (line_no == 1), F.concat(F.lit("\ufeff"), "value"))
            .otherwise(F.col("value")).alias("value"),
            "source_file",
            line_no.alias("line_no"),
        )
    )


def split_offsets(located: DataFrame) -> DataFrame:
    """Per file split: ``_path, _block, _first, _rows, _offset, _marked``.

    ``_first`` is its first row's position, ``_offset`` the rows before it in
    its file, and ``_marked`` says that the file begins with a byte-order mark.
    The table has one row per split, so it goes to every task unless there are
    more than ``BROADCAST_SPLITS``.
    """
    splits = located.groupBy("_path", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"),
        F.sum(F.octet_length("value") + 1).alias("_bytes"), F.first("_size").alias("_size"),
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # The last line may lack its line feed, which was counted above.
    longer = F.col("_size") - F.sum("_bytes").over(Window.partitionBy("_path"))
    return broadcast_if_small(splits.select(
        "_path", "_block", "_first", "_rows", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        (longer.isin(2, 3) & ~F.col("_path").rlike(COMPRESSED)).alias("_marked")), BROADCAST_SPLITS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Apply the line grammar to ``value, source_file, line_no``.

    Adds the typed posting columns and ``reason``: NULL for a valid line,
    otherwise the first rule it breaks.
    """
    fields = F.split(F.col("value"), ",", -1)
    n_fields = F.size(fields)
    posting_type = integer_field(F.get(fields, 0), 32)
    post_id = integer_field(F.get(fields, 1), 64)
    accepted_text = F.get(fields, 2)
    parent_text = F.get(fields, 3)
    accepted = integer_field(accepted_text, 64)
    parent = integer_field(parent_text, 64)
    score = integer_field(F.get(fields, 4), 32)
    reason = (
        F.when(n_fields < 5, F.lit("too_few_fields"))
        .when(posting_type.isNull(), F.lit("bad_posting_type"))
        .when(post_id.isNull(), F.lit("bad_id"))
        .when((accepted_text != "") & accepted.isNull(), F.lit("bad_accepted_answer_id"))
        .when((parent_text != "") & parent.isNull(), F.lit("bad_parent_id"))
        .when(score.isNull(), F.lit("bad_score"))
    )
    return lines.select(
        posting_type.alias("posting_type"),
        post_id.alias("id"),
        accepted.alias("accepted_answer_id"),
        parent.alias("parent_id"),
        score.alias("score"),
        F.nullif(F.get(fields, 5), F.lit("")).alias("tag"),
        "source_file",
        "line_no",
        "value",
        reason.alias("reason"),
    )


def parse_postings(lines: DataFrame) -> DataFrame:
    """Typed postings of the valid lines, repeats kept, with their line location."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNull())
        .select(*POSTING_COLUMNS, "source_file", "line_no")
    )


def validate_post_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: every invalid line, unchanged, with the first rule it breaks."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "value", "reason")
    )


def load_posts_table(lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Ingest dump lines into a typed postings table and a quarantine, in one pass.

    Both land under ``output`` as partitions of one write (``kind=posting`` and
    ``kind=quarantine``), so the raw lines are scanned once. The write replaces
    whatever an earlier or interrupted run left there, and Spark's commit
    protocol publishes files only when the job succeeds, so every valid line
    appears exactly once however often the job is rerun.

    Returns ``(postings, quarantine)`` as read back from the written table.
    """
    classified = classify_lines(lines).select(
        *POSTING_COLUMNS,
        "source_file",
        "line_no",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("posting")).otherwise(F.lit("quarantine")).alias("kind"),
    )
    classified.write.mode("overwrite").partitionBy("kind").parquet(output)
    return read_loaded_postings(lines.sparkSession, output), read_loaded_quarantine(lines.sparkSession, output)


def read_loaded_postings(spark: SparkSession, output: str) -> DataFrame:
    """The typed postings table written by :func:`load_posts_table`."""
    return (
        spark.read.schema(LOADED_SCHEMA).option("basePath", output).parquet(output)
        .where(F.col("kind") == "posting")
        .select(*POSTING_COLUMNS, "source_file", "line_no")
    )


def read_loaded_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The quarantine written by :func:`load_posts_table`."""
    return (
        spark.read.schema(LOADED_SCHEMA).option("basePath", output).parquet(output)
        .where(F.col("kind") == "quarantine")
        .select("source_file", "line_no", "value", "reason")
    )


def posting_lines(postings: DataFrame) -> DataFrame:
    """Typed postings rendered as dump lines: ``value``.

    Integers in plain decimal, NULLs as empty fields, the tag exactly as
    stored; the tag field is always present, so a NULL tag ends the line
    in a comma.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in POSTING_COLUMNS]
    return postings.select(F.concat_ws(",", *fields).alias("value"))


def export_posting_lines(postings: DataFrame, output: str) -> DataFrame:
    """Write postings as UTF-8 dump files without a header; returns the lines read back.

    The files lie in ``output/lines``. A tag with a line feed would break its
    line in two, so such postings go to the table ``output/set_aside``; their
    lines are among those returned, in one piece each.
    """
    breaks = F.coalesce(F.contains("tag", F.lit("\n")), F.lit(False))
    posting_lines(postings.where(~breaks)).write.mode("overwrite").option("lineSep", "\n").text(f"{output}/lines")
    postings.where(breaks).select(*POSTING_COLUMNS).write.mode("overwrite").parquet(f"{output}/set_aside")
    spark = postings.sparkSession
    written = spark.read.schema("value string").option("lineSep", "\n").text(f"{output}/lines")
    return written.unionByName(posting_lines(spark.read.parquet(f"{output}/set_aside")))
