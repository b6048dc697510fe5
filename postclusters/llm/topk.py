"""Exact nearest vectors by inner product, reading sorted lists without random access.

Every component of the vectors is a list sorted by its value. A query reads
each list from the end that suits the sign of its own component, deeper in each
round. What it has read of a vector gives the score a lower and an upper bound:
the unread components lie between the list's far end and the value reached.
Vectors whose upper bound falls below the k-th best lower bound are out; the
round in which no more than a few are left ends the reading, and their scores
are resolved in full.

Queries meet the vectors in cells of bounded size, and bounds of all queries of
a cell are matrix products. Components are integers, so every sum is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

QUERY_BLOCK = 2_000      # queries in a cell
VECTOR_BLOCK = 16_000    # vectors in a cell
SLICE = 2_000            # vectors whose bounds are held at once
DEPTHS = (0.25, 0.5, 0.75)  # shares of a list read by the end of each round


def quantized(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, or null if one is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, whole)


def best_in_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int,
                  floor: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every query, the vectors of one block that can be among its ``k`` best, with their scores.

    ``own`` marks pairs that don't count; ``floor`` is each query's k-th best
    score so far, and rises with what this block has.
    """
    n = len(vectors)
    order = np.sort(vectors, axis=0)
    rank = np.argsort(np.argsort(vectors, axis=0, kind="stable"), axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    alive = ~own
    for depth in DEPTHS:
        read = int(n * depth)
        if not read or read >= n:
            continue
        from_top, from_bottom = rank >= n - read, rank < read
        # Read components count as they are. An unread one lies between the far end of its list
        # and the value reached, and its product with the query's component between two numbers.
        most = (np.where(from_top, vectors, order[n - read]), np.where(from_bottom, vectors, order[read - 1]))
        least = (np.where(from_top, vectors, order[0]), np.where(from_bottom, vectors, order[-1]))
        upper = up @ most[0].T + down @ most[1].T
        lower = up @ least[0].T + down @ least[1].T
        if n > k:
            kth = np.partition(np.where(own, -np.inf, lower), n - k, axis=1)[:, n - k]
            floor[:] = np.maximum(floor, kth)
        alive &= upper >= floor[:, None]
        if alive.sum() <= 2 * k * len(queries):
            break
    q, v = np.nonzero(alive)
    scores = np.einsum("ij,ij->i", queries[q], vectors[v]) if len(q) < n * len(queries) / 8 else (queries @ vectors.T)[q, v]
    return q, v, scores


def top_k(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """``query_id, rank, <id_col>, score`` of the ``k`` best rows for every row where ``queries`` holds.

    ``vector_col`` holds arrays of whole numbers. A row's own id is no
    candidate; ties go to the smaller id, and a query with fewer candidates
    gets them all. Rows with a null id or vector take no part, an empty vector
    matches only empty ones, and vectors of different lengths never meet.
    Repeated rows count once.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.size(vector_col).alias("width"),
        F.coalesce(queries, F.lit(False)).alias("asks")).distinct()
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    query_blocks, vector_blocks = -(-asking // QUERY_BLOCK) or 1, -(-n // VECTOR_BLOCK) or 1
    spread = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = rows.where("asks").select("id", "v", "width", spread(query_blocks).alias("q"), every(vector_blocks).alias("b"))
    held = rows.select("id", "v", "width", every(query_blocks).alias("q"), spread(vector_blocks).alias("b"))

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            ids, questions = left["id"].to_numpy(), np.stack(left["v"]).astype(float)
            floor = np.full(len(left), -np.inf)
            for at in range(0, len(right), SLICE):
                block = right.iloc[at : at + SLICE]
                others = block["id"].to_numpy()
                q, v, score = best_in_block(questions, np.stack(block["v"]).astype(float),
                                            ids[:, None] == others[None, :], k, floor)
                out.append(pd.DataFrame({"place": q, "query_id": ids[q], "id": others[v], "score": score.astype("int64")}))
        if not out:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        found = pd.concat(out).sort_values(["place", "score", "id"], ascending=[True, False, True])
        return found.groupby("place").head(k)[["query_id", "id", "score"]]

    kind = vectors.schema[id_col].dataType.simpleString()
    found = asked.groupBy("q", "b", "width").cogroup(held.groupBy("q", "b", "width")).applyInPandas(
        best, f"query_id {kind}, id {kind}, score bigint")
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
