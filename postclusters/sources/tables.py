"""Readers for the typed tables a clustering run works on.

Each reader takes the folder that holds the tables and applies the fixed
schema, so columns are pruned and filters pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postclusters.config import ClusterConfig

POSTING_FIELDS = ["posting_type", "id", "accepted_answer_id", "parent_id", "score", "tag"]

POSTING_SCHEMA = T.StructType([
    T.StructField("posting_type", T.IntegerType(), True),
    T.StructField("id", T.LongType(), True),
    T.StructField("accepted_answer_id", T.LongType(), True),
    T.StructField("parent_id", T.LongType(), True),
    T.StructField("score", T.IntegerType(), True),
    T.StructField("tag", T.StringType(), True),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("event_time", T.TimestampType(), True),
    T.StructField("arrival_time", T.TimestampType(), True),
    *POSTING_SCHEMA.fields,
])

LINE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
])

CENTROID_SET_SCHEMA = T.StructType([
    T.StructField("set_name", T.StringType(), True),
    T.StructField("centroid_id", T.LongType(), True),
    T.StructField("cx", T.LongType(), True),
    T.StructField("cy", T.LongType(), True),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The typed postings table ``posts``."""
    return spark.read.schema(POSTING_SCHEMA).parquet(table_path(folder, "posts"))


def read_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dump lines with their file name and line number (``post_lines``)."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(folder, "post_lines"))


def read_post_events(spark: SparkSession, folder: str) -> DataFrame:
    """The posting stream ``post_events`` read as a bounded table."""
    return spark.read.schema(EVENT_SCHEMA).parquet(table_path(folder, "post_events"))


def read_centroid_set(spark: SparkSession, folder: str, set_name: str) -> DataFrame:
    """One named set of stored centroids: ``centroid_id, cx, cy``."""
    return (
        spark.read.schema(CENTROID_SET_SCHEMA)
        .parquet(table_path(folder, "seed_centroids"))
        .where(F.col("set_name") == set_name)
        .select("centroid_id", "cx", "cy")
    )


def read_languages(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """The language list in index order.

    The table is a fixed dimension: it becomes a literal of every plan.
    """
    rows = (
        spark.read.parquet(table_path(folder, "languages"))
        .select("lang_index", "language")
        .orderBy("lang_index")
        .collect()
    )
    indexes = [r["lang_index"] for r in rows]
    if indexes != list(range(len(rows))):
        raise ValueError("languages must be indexed 0, 1, 2, ... without gaps")
    return tuple(r["language"] for r in rows)


def config_for(spark: SparkSession, folder: str, **overrides) -> ClusterConfig:
    """Default parameters with the language list read from ``folder``."""
    return ClusterConfig(languages=read_languages(spark, folder), **overrides)
