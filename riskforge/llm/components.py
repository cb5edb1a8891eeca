"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.session import run_dir


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` nodes' components under the links ``a[i]``-``b[i]``."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[a], labels[b])
        after = labels.copy()
        np.minimum.at(after, labels[a], low)
        np.minimum.at(after, labels[b], low)
        after = after[after]
        if np.array_equal(after, labels):
            return labels
        labels = after


def _stored(links: DataFrame, folder: str, step: int) -> tuple[DataFrame, tuple]:
    links.write.parquet(f"{folder}/{step}")
    stored = links.sparkSession.read.parquet(f"{folder}/{step}")
    state = stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return stored, tuple(state)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``-``b`` (long).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours its smallest one, then its smaller neighbours.  The links shrink
    to stars around the smallest nodes in about log(n) rounds.  A node's
    neighbours are never gathered, only their minimum, so hubs cost no memory.
    Each round is stored in the work folder, where a lost executor can't undo it.
    Null ends and links of a node to itself are left out.
    """
    folder = run_dir(links.sparkSession, "components")
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, state = _stored(ordered.where("a <> b").distinct(), folder, 0)
    step = 0
    while state[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        before, step = state, step + 1
        current, state = _stored(small.where("a <> b").distinct(), folder, step)
        if state == before:
            break
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
