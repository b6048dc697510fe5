"""A Merkle manifest of a table: one hash tree per group, and one over the groups.

Leaves stand in a fixed order, and every run of FAN_OUT neighbours has a parent:
the SHA-256 of their digests, one after the other. While a parent is hashed, it
keeps a copy of the hash state before each child. To check a changed leaf, the
state before it is resumed with the new digest and the siblings to its right;
nothing to its left is hashed again.

Trees are built in blocks of a few levels, each in one task. The blocks'
tops are the leaves of the next stage, so a tree of any size takes few stages.
Downwards, each block receives the runs on the way from its top to the root.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from postclusters.session import broadcast_if_small, materialize

FAN_OUT = 2   # children of a parent
LEVELS = 10   # of a tree in one block, which so has up to 1,024 nodes
DIGEST = 64   # letters of a digest

ABOVE = "slots array<int>, runs array<string>"  # on the way up from a node: its place in each run, and the run's digests


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as ``<UTF-8 bytes>:<value>``, a null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Parent:
    """A node with its children's digests and the hash state before each of them."""

    def __init__(self, children: list[str]):
        self.children = [c.encode() for c in children]
        self.states, state = [], hashlib.sha256()
        for child in self.children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest()

    def fold(self, slot: int, digest: str) -> str:
        """This node's digest with another child in ``slot``."""
        state = self.states[slot].copy()
        state.update(digest.encode())
        for sibling in self.children[slot + 1 :]:
            state.update(sibling)
        return state.hexdigest()


def levels_over(digests: list[str], size: int, most: int) -> list[list[Parent]]:
    """The parents over one block, level by level and ``most`` levels at most, in a tree whose stage has ``size`` nodes."""
    levels = []
    while size > 1 and len(levels) < most:
        levels.append([Parent(digests[i : i + FAN_OUT]) for i in range(0, len(digests), FAN_OUT)])
        digests, size = [p.digest for p in levels[-1]], -(-size // FAN_OUT)
    return levels


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``place`` (from 0, by ``order``) and ``size`` of their ``tree``; null keys come first.

    A range partitioning sorts all trees at once, so a large one spreads over many tasks.
    """
    by = ["tree", *order, "copy"]  # equal rows can lie in different tasks
    ordered = materialize(nodes.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*by)
                          .sortWithinPartitions(*by).withColumn("copy", F.monotonically_increasing_id()))
    task = F.shiftright("copy", 33)
    within = Window.partitionBy("tree")
    runs = ordered.groupBy("tree", task.alias("task")).agg(F.min("copy").alias("first"), F.count("*").alias("n")).select(
        F.col("tree").alias("of"), "task", (F.sum("n").over(within.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(within).alias("size"))  # one row per task and tree in it
    return ordered.join(broadcast_if_small(runs), F.col("tree").eqNullSafe(F.col("of")) & (task == F.col("task"))).withColumn(
        "place", F.col("copy") + F.col("shift")).drop("copy", "of", "task", "shift")


def stages(leaves: DataFrame, most: int) -> list[DataFrame]:
    """``tree, place, size, digest`` of the leaves, of their blocks' tops, of those' and so on, up to one node per tree."""
    found, width = [leaves], FAN_OUT**most
    largest = leaves.agg(F.max("size")).first()[0] or 0

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block, size = block.sort_values("place"), int(block["size"].iloc[0])
        levels = levels_over([*block["digest"]], size, most)
        digest = levels[-1][0].digest if levels else block["digest"].iloc[0]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["place"].iloc[0] // width,
                             "size": -(-size // width), "digest": digest})

    while largest > 1:
        blocks = found[-1].select("tree", "place", "size", "digest").groupBy("tree", F.expr(f"place DIV {width}"))
        found.append(materialize(blocks.applyInPandas(top, "tree bigint, place bigint, size bigint, digest string")))
        largest = -(-largest // width)
    return found


def way_up(levels: list[list[Parent]], at: int) -> tuple[list[int], list[str]]:
    """The place in each run, and the runs, from the node at place ``at`` of a block to its top."""
    slots, runs = [], []
    for parents in levels:
        slots.append(at % FAN_OUT)
        at //= FAN_OUT
        runs.append(b"".join(parents[at].children).decode())
    return slots, runs


def ways_up(nodes: DataFrame, above: DataFrame, most: int) -> DataFrame:
    """``tree, place, digest`` of ``nodes`` and their way to the root, given that of their blocks' tops."""

    def extend(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        if not len(block):
            return pd.DataFrame(columns=["tree", "place", "digest", "slots", "runs"])
        levels = levels_over([*block["digest"]], int(block["size"].iloc[0]), most)
        ways = [way_up(levels, i) for i in range(len(block))]
        return block[["tree", "place", "digest"]].assign(slots=[[*s, *top["slots"].iloc[0]] for s, _ in ways],
                                                         runs=[[*r, *top["runs"].iloc[0]] for _, r in ways])

    return in_blocks(nodes.select("tree", "place", "size", "digest"), above, most).applyInPandas(
        extend, f"tree bigint, place bigint, digest string, {ABOVE}")


def in_blocks(nodes: DataFrame, above: DataFrame, most: int):
    return nodes.groupBy("tree", F.expr(f"place DIV {FAN_OUT**most}")).cogroup(above.groupBy("tree", "place"))


def verify(docs: DataFrame, digest: Column, current: Column, id_col: str = "doc_id", group_col: str = "lang",
           most: int = LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` over ``digest`` and check each row's ``current`` digest against it.

    Returns per row its id, ``leaf`` (its digest), ``siblings`` (their digests
    on the way to the root, joined), ``subroot`` (of its group), ``root``, and
    ``folded_root``, which differs from ``root`` if the row has changed.

    Leaves are ordered by id, equal ids by digest, null ids first. Groups are
    ordered by name, the null group first; a group of one row is its own
    subroot. Repeated rows are leaves of their own. Texts count in full, and a
    null differs from an empty text. An empty table has no rows. Other columns
    are ignored unless ``digest`` uses them. ``most`` levels are built in one task.
    """
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("tree"),
                                   digest.alias("digest"), current.alias("current")))
    names = numbered(rows.select(F.col("tree").alias("name")).distinct().withColumn("tree", F.lit(0).cast("long")), ["name"])
    number = broadcast_if_small(names.select("name", F.col("place").alias("number")))
    leaves = materialize(numbered(rows, ["id", "digest"]).join(number, F.col("tree").eqNullSafe(F.col("name")))
                         .drop("tree", "name").withColumnRenamed("number", "tree"))
    grown = stages(leaves, most)
    tops = grown[-1].select("tree", F.col("digest").alias("subroot"))
    groups = stages(tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                F.lit(tops.count()).cast("long").alias("size"), F.col("subroot").alias("digest")), most)
    root = groups[-1].select("digest").first()

    nowhere = [F.array().cast("array<int>").alias("slots"), F.array().cast("array<string>").alias("runs")]
    above = groups[-1].select("tree", "place", "digest", *nowhere)
    for nodes in groups[-2::-1]:
        above = ways_up(nodes, above, most)
    above = materialize(above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "digest", "slots", "runs"))
    for nodes in grown[-2:0:-1]:
        above = materialize(ways_up(nodes, above, most))

    def fold(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        if not len(block):
            return pd.DataFrame(columns=["id", "leaf", "siblings", "tree", "folded_root"])
        levels = levels_over([*block["digest"]], int(block["size"].iloc[0]), most)
        outer = [(slot, Parent([run[i : i + DIGEST] for i in range(0, len(run), DIGEST)]))
                 for slot, run in zip(top["slots"].iloc[0], top["runs"].iloc[0])]
        siblings, folded = [], []
        for at, digest in enumerate(block["current"]):
            way, others = [], []
            for parents in levels:
                way.append((at % FAN_OUT, parents[at // FAN_OUT]))
                at //= FAN_OUT
            for slot, parent in way + outer:
                digest = parent.fold(slot, digest)
                others += parent.children[:slot] + parent.children[slot + 1 :]
            siblings.append(b"".join(others).decode())
            folded.append(digest)
        return block[["id", "tree"]].assign(leaf=block["digest"], siblings=siblings, folded_root=folded)

    kind = docs.schema[id_col].dataType.simpleString()
    folded = in_blocks(leaves, above, most).applyInPandas(
        fold, f"id {kind}, leaf string, siblings string, tree bigint, folded_root string")
    return folded.join(broadcast_if_small(tops), "tree").select(
        F.col("id").alias(id_col), "leaf", "siblings", "subroot", F.lit(root and root[0]).alias("root"), "folded_root")
