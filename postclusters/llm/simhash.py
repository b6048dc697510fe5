"""Near-duplicate texts by SimHash, with candidates from pigeonring filtering.

A fingerprint's 64 bits form a ring of eight segments. If two fingerprints
differ in at most three bits, then some chain of consecutive segments keeps
within its proportional share of the differences at every length: none over
one or two segments, at most one over three, four and five. So the first two
segments of the chain agree and at most one of the next three differs. Four
agreeing segments of a chain are therefore a key that any such pair shares, and
only fingerprints with a common key are compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from postclusters.llm.blocks import cells
from postclusters.llm.components import connected_components, spanning_links
from postclusters.session import materialize

SHINGLE = 3     # words in a shingle
DISTANCE = 3    # most differing bits of linked fingerprints
SEGMENTS = 8    # of eight bits each
CHAIN = 5       # consecutive segments looked at


def simhash(text: str | None) -> int:
    """The 64-bit fingerprint of a text: each bit as in over half of its shingles' hashes.

    Words are separated by ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle is one shingle; one without words gets 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, (ends[SHINGLE - 1 :] - 1).tolist())]
                      or [digest(line, 42)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[at : at + 100_000].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return texts.map(simhash)


def chain_keys(fingerprint: Column) -> Column:
    """The keys of a fingerprint: for each chain of the ring, its first two segments and two of the next three."""
    segment = [F.shiftrightunsigned(fingerprint, 8 * i).bitwiseAND(255) for i in range(SEGMENTS)]
    keys = []
    for start in range(SEGMENTS):
        chain = [segment[(start + i) % SEGMENTS] for i in range(CHAIN)]
        for left_out in range(2, CHAIN):
            key = F.lit(start * CHAIN + left_out).cast("long")
            for i in range(CHAIN):
                if i != left_out:
                    key = F.shiftleft(key, 8).bitwiseOR(chain[i])
            keys.append(key)
    return F.array(*keys)


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the distinct values of column ``fp`` as all pairs within ``DISTANCE`` bits do."""
    keyed = fingerprints.select("fp", F.explode(chain_keys(F.col("fp"))).alias("key"))

    def compare(batches):
        for batch in batches:
            found = []
            for left, right in zip(batch["left"], batch["right"]):
                both = np.concatenate([np.asarray(x, dtype=np.int64) for x in (left, right)])
                linked = np.bitwise_count((both[:, None] ^ both[None, :]).view(np.uint64)) <= DISTANCE
                found.append(np.stack(spanning_links(both, linked)))
            yield pd.DataFrame(np.concatenate(found, axis=1).T if found else [], columns=["a", "b"], dtype="int64")

    return cells(keyed, ["key"], "fp").select("left", "right").mapInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``fp`` (the fingerprint as a bigint) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most three
    differing bits, the row's own included. Texts with the same fingerprint are
    linked through it and never paired, so groups of copies of any size cost
    one row each. A null or empty text has fingerprint 0, linked like any
    other. Repeated rows keep their rows; a null id has a component but never names one.
    """
    docs = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(text_col).alias("fp")))
    distinct = materialize(docs.groupBy("fp").agg(F.min("id").alias("first")))
    roots = connected_components(link_fingerprints(distinct)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialize(rooted.join(smallest, "root").select("fp", "component_id"))
    return docs.join(named, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
