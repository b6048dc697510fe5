"""Sums of arrays over all rows of a table."""

from __future__ import annotations

from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def summed(rows: DataFrame, per_batch) -> np.ndarray | float:
    """The sum of ``per_batch(batch)``, one flat float array, over all pandas batches of ``rows``.

    Each task returns one array and the arrays meet in a tree, so neither a
    task nor the driver holds more than a few of them. 0.0 without rows.
    """

    def partial(batches):
        total = sum(map(per_batch, batches))
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"part": [total.tobytes()]})

    parts = rows.mapInPandas(partial, "part binary").rdd.map(lambda r: np.frombuffer(bytes(r[0])))
    return parts.treeAggregate(0.0, add, add, 3)
