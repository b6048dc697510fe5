"""Batches of similar length for training, with the least padding.

Texts become pieces of at most one context. One histogram of their lengths
over all texts is enough to choose the length buckets: dynamic programming
finds the bounds that minimise the padding. Inside a bucket, pieces fill
batches up to a budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

CONTEXT = 4096        # most tokens in a piece
BUCKETS = 12          # most length buckets
BATCH_TOKENS = 65_536  # padded tokens in a batch
PARTS = 256           # into which a bucket is dealt for numbering its pieces


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper bounds of at most ``buckets`` buckets with the least padding.

    ``lengths`` rises and ``counts`` says how many pieces have each length. A
    bucket's bound is the length of its longest piece.
    """
    n = len(lengths)
    pieces = np.concatenate([[0.0], np.cumsum(counts)])
    least = np.full(n + 1, np.inf)  # padded tokens of the first i lengths in the buckets so far
    least[0] = 0.0
    cuts = []
    for _ in range(min(buckets, n)):
        following, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        following[0] = 0.0
        for j in range(1, n + 1):
            padded = least[:j] + lengths[j - 1] * (pieces[j] - pieces[:j])
            cut[j] = padded.argmin()
            following[j] = padded[cut[j]]
        cuts.append(cut)
        least = following
    bounds, at = [], n
    for cut in reversed(cuts):
        if at:
            bounds.append(int(lengths[at - 1]))
            at = cut[at]
    return bounds[::-1]


def pack(lengths: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens", context: int = CONTEXT,
         buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Per piece of every text: its id, ``start`` and ``length`` in tokens, ``bucket`` and ``batch``.

    ``bucket`` is the length that the piece is padded to; ``bucket`` and
    ``batch`` together name a batch. Texts longer than ``context`` give several
    pieces, the last one with the rest. A null or zero length gives one piece of
    length 0. All batches but the last of a bucket are full. Repeated rows are
    packed once each, null ids like any other; an empty table gives no pieces.
    """
    n = F.coalesce(F.col(length_col).cast("long"), F.lit(0))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(n - 1, F.lit(0)), F.lit(context).cast("long"))
    pieces = lengths.select(F.col(id_col).alias("id"), n.alias("n"), F.explode(starts).alias("start")).select(
        "id", "start", F.least(F.col("n") - F.col("start"), F.lit(context)).cast("int").alias("length"))
    histogram = sorted(tuple(r) for r in pieces.groupBy("length").count().collect())  # at most one row per length
    bounds = bucket_bounds(*np.array(histogram or [(0, 0)], dtype=float).T, buckets)

    bucket = F.array_min(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound >= F.col("length")))
    dealt = pieces.withColumn("bucket", bucket).withColumn("part", F.pmod(F.xxhash64("id", "start"), F.lit(PARTS)).cast("int"))
    sizes = dealt.groupBy("bucket", "part").count()  # at most BUCKETS * PARTS rows, so it can be broadcast
    before = F.sum("count").over(Window.partitionBy("bucket").orderBy("part")) - F.col("count")
    numbered = dealt.withColumn("place", F.row_number().over(
        Window.partitionBy("bucket", "part").orderBy("id", "start"))).join(
        F.broadcast(sizes.select("bucket", "part", before.alias("before"))), ["bucket", "part"])
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("bucket", F.lit(1))))
    batch = F.floor((F.col("before") + F.col("place") - 1) / room)
    return numbered.select(F.col("id").alias(id_col), "start", "length", "bucket", batch.cast("long").alias("batch"))
