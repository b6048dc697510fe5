"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from postclusters.session import materialize

FAN_OUT = 32  # most links from one member of a group to the others


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every end of ``links`` (columns ``a`` and ``b``, bigint); one root per component.

    Rounds of contraction: every node moves to the neighbour (or itself) that
    comes first in a random order, new in each round, and links between moved
    nodes remain. The number of nodes left falls by a constant factor a round,
    whatever the shape of the graph. Each round's tables are written, so a lost
    executor costs no earlier round. Null ends and loops count for nothing.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct())
    roots = None
    for turn in range(1000):
        if links.isEmpty():
            break
        order = F.xxhash64(F.lit(turn), F.col("b"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min_by("b", order).alias("b"))
        moves = materialize(best.select(F.col("a").alias("node"), F.when(
            F.xxhash64(F.lit(turn), F.col("a")) < order, F.col("a")).otherwise(F.col("b")).alias("to")))
        to_a = moves.select(F.col("node").alias("a"), F.col("to").alias("new_a"))
        to_b = moves.select(F.col("node").alias("b"), F.col("to").alias("new_b"))
        links = materialize(links.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
                            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                            .distinct())
        if roots is None:
            roots = moves.withColumnRenamed("to", "root")
        else:
            moved = moves.select(F.col("node").alias("root"), F.col("to"))
            roots = materialize(roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")))
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots


def spanning_links(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect ``ids`` as the symmetric matrix ``linked`` does, at most one per id.

    The members of a connected set hang together as a tree of bounded fan-out.
    """
    label = np.arange(len(ids))
    while True:
        least = np.minimum(label, np.where(linked, label, len(ids)).min(1, initial=len(ids)))
        least = least[least]
        if (least == label).all():
            break
        label = least
    order = np.argsort(label, kind="stable")
    first = np.searchsorted(label[order], label[order])
    place = np.arange(len(ids)) - first
    member = place > 0
    return ids[order][member], ids[order][(first + (place - 1) // FAN_OUT)[member]]
