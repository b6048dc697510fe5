"""Session-level helpers: shared scratch folders and lineage cuts.

Jobs never set a master or create a session. Anything they must keep beyond
one action (fit state, stream checkpoints, intermediate tables) goes under
the shared folder the cluster names in ``spark.checkpoint.dir``, so it
survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/postclusters/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small, reused table.

    Writes a reliable checkpoint when the session names a checkpoint folder,
    so a lost executor does not force a rescan of the input; otherwise keeps
    the rows in memory and on disk, recomputed from lineage if lost.
    """
    spark = df.sparkSession
    if checkpoint_root(spark) is not None:
        ensure_checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df``, stored and counted: marked for broadcast with at most ``rows`` rows, else left to a shuffled join."""
    stored = materialize(df)
    return F.broadcast(stored) if stored.limit(rows + 1).count() <= rows else stored
