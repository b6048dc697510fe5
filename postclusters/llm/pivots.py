"""Near-duplicate vectors from an index of pivot permutations.

A fixed set of reference directions, the pivots, describes every vector by its
nearest pivots in order. Close vectors see nearly the same order, so they share
pivots at its head. Inverted lists hold the vectors under each pair of their
nearest pivots, so vectors that meet in a list share at least two; their cosine
is then computed in full, in the first list that they share. The pivots are
drawn at random, not from the data, so a crowded region gets no more of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, ShortType

from postclusters.llm.blocks import cells
from postclusters.llm.components import connected_components, spanning_links
from postclusters.session import materialize

PIVOTS = 96   # reference directions
NEAREST = 5   # of them that describe a vector
PAIRS = list(combinations(range(NEAREST), 2))


def pivots(width: int) -> np.ndarray:
    """The reference directions for vectors of one length."""
    drawn = np.random.default_rng(width).normal(size=(PIVOTS, width))
    return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)


@F.pandas_udf(ArrayType(ShortType()))
def nearest_pivots(vectors: pd.Series) -> pd.Series:
    """The numbers of each vector's nearest pivots, in rising order."""
    out = pd.Series(index=vectors.index, dtype=object)
    for width, some in vectors.groupby(vectors.map(len)):
        closeness = np.stack(some).astype(float) @ pivots(width).T
        near = np.sort(np.argpartition(-closeness, NEAREST, axis=1)[:, :NEAREST], axis=1)
        out[some.index] = pd.Series(list(near.astype("int16")), index=some.index)
    return out


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _columns(items: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, copies, unit vectors and a table of nearest pivots of the members of one block."""
    ids, copies = (items.field(name).to_numpy(zero_copy_only=False) for name in ("first", "copies"))
    vectors = items.field("v").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(items), -1)
    near = np.zeros((len(items), PIVOTS), dtype=np.float32)
    np.put_along_axis(near, items.field("near").flatten().to_numpy().astype(int).reshape(-1, NEAREST), 1, axis=1)
    return ids, copies, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), near


def link_vectors(classes: DataFrame, least: float) -> DataFrame:
    """``a, links, b`` for members of the inverted lists: how many vectors each is linked to in one
    list that is their first common one, and (b) a link of a tree that connects them."""
    item = F.struct("first", "copies", "v", "near")
    pairs = F.array(*[F.col("near")[a] * PIVOTS + F.col("near")[b] for a, b in PAIRS])
    posted = classes.select("label", F.size("v").alias("width"), item.alias("item"), F.explode(pairs).alias("pair"))

    def compare(batches):
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                pair = batch.column("pair")[row].as_py()
                left, right = (batch.column(side)[row].values for side in ("left", "right"))
                same = len(right) == 0
                a = _columns(left)
                b = a if same else _columns(right)
                earlier = np.arange(PIVOTS) < pair % PIVOTS
                earlier[pair // PIVOTS] = False
                linked = (a[2] @ b[2].T >= least) & (a[3][:, earlier] @ b[3][:, earlier].T == 0)
                if same:
                    np.fill_diagonal(linked, False)
                    ids, matrix, links = a[0], linked, linked @ a[1]
                else:
                    ids = np.concatenate([a[0], b[0]])
                    matrix = np.block([[np.zeros((len(a[0]),) * 2, bool), linked],
                                       [linked.T, np.zeros((len(b[0]),) * 2, bool)]])
                    links = np.concatenate([linked @ b[1], linked.T @ a[1]])
                if links.any():
                    some = links > 0
                    found.append((ids[some], links[some], ids[some]))
                    one, other = spanning_links(ids, matrix)
                    found.append((one, np.zeros(len(one), dtype="int64"), other))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)],
                                                 names=["a", "links", "b"])

    met = cells(posted, ["label", "width", "pair"], "item")
    return met.select("pair", "left", "right").mapInArrow(compare, "a bigint, links bigint, b bigint")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Rows link if their labels are equal and not null and the cosine of their
    vectors is at least ``least``. ``n_links`` counts the rows linked directly,
    ``component_id`` is the smallest id reachable over links, and ``kept`` says
    that it is the row's own. The index can miss a link (see the module), but
    never makes one below ``least``. Equal vectors are one member of the index
    with a number of copies. Null and zero vectors, and those with null or
    non-finite components, link with nothing; so do rows with a null id or label.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.col(label_col).alias("label"))
    able = usable(F.col("v")) & F.col("id").isNotNull() & F.col("label").isNotNull()
    classes = materialize(rows.where(able).groupBy("label", "v").agg(
        F.min("id").cast("long").alias("first"), F.count("*").alias("copies")).withColumn("near", nearest_pivots("v")))
    links = materialize(link_vectors(classes, least))
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "first")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    smallest = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = (classes.join(counts, "first", "left")
             .join(roots.join(smallest, "root").select("first", "component_id"), "first", "left")
             .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "first").alias("component_id")))
    linked = rows.withColumn("able", able).join(materialize(named).withColumn("able", F.lit(True)),
                                                ["label", "v", "able"], "left")
    own = F.coalesce("component_id", F.col("id").cast("long"))
    return linked.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         own.alias("component_id"), F.coalesce(F.col("id") == own, F.lit(True)).alias("kept"))
