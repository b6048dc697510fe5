"""Comparison of rows that share a key, in cells of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BLOCK = 1024  # rows of one key that are compared as a unit


def cells(rows: DataFrame, keys: list[str], item: str) -> DataFrame:
    """The rows of each key in cells, so that every two rows of a key meet in exactly one cell or more.

    Returns ``keys``, ``i``, ``j``, ``left`` and ``right``: arrays of the
    distinct values of column ``item`` in blocks ``i`` and ``j`` of the key. A
    key with up to ``BLOCK`` rows has one cell, with an empty ``right``; a more
    frequent one is dealt into blocks by a hash and has a cell for each pair of
    blocks, so no task receives a whole frequent key. Keys with a single row
    are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1")
    met = rows.join(sizes, keys).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    dealt = met.withColumn("block", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
    placed = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    mine = F.col("block") <= F.col("other")
    return (placed.groupBy(*keys, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
            .agg(F.collect_list(F.when(mine, F.col(item))).alias("left"),
                 F.collect_list(F.when(~mine, F.col(item))).alias("right")))
