"""Runs of several stages that a later call can take up where they stopped."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


class Run:
    """A folder of stage results with a manifest of the finished ones.

    Every attempt at a stage fills a folder of its own. Only when it is done
    does the manifest get a row that names the folder and what the stage was
    made from, so half-written results are never taken for finished ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def finished(self) -> dict[tuple[str, str], str]:
        """The folder of each finished stage, by its name and the digest of its inputs."""
        try:
            rows = self.spark.read.schema("stage string, inputs string, folder string").parquet(f"{self.path}/manifest")
        except AnalysisException:  # nothing is finished yet
            return {}
        return {(r["stage"], r["inputs"]): r["folder"] for r in rows.collect()}

    def stage(self, name: str, inputs: object, work: Callable[[str], object]) -> str:
        """The folder with the results of stage ``name`` made from ``inputs``, any value with a stable ``repr``.

        Calls ``work(folder)`` to fill a new folder, unless the stage is finished.
        """
        digest = hashlib.sha256(repr(inputs).encode()).hexdigest()[:24]
        if folder := self.finished().get((name, digest)):
            return f"{self.path}/{folder}"
        folder = f"{name}-{uuid.uuid4().hex[:12]}"
        work(f"{self.path}/{folder}")
        self.spark.createDataFrame([(name, digest, folder)], "stage string, inputs string, folder string").coalesce(
            1).write.mode("append").parquet(f"{self.path}/manifest")
        return f"{self.path}/{folder}"


def files_version(table: DataFrame) -> tuple:
    """Stands for the files behind ``table`` by their paths, sizes and times of change; reads no rows."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.select(F.xxhash64("*").cast("decimal(38,0)").alias("h")).agg(F.count("h"), F.sum("h")).first())
