"""Near-duplicate embeddings by spherical-cap filters.

Every vector goes to all filter directions that it points towards closely
enough; similar vectors share some of them with near certainty.  The directions
are a random product code: each is made of one short codeword for each block of
dimensions, so a vector's filters are listed block by block, leaving out whatever
can no longer reach the cap, instead of testing every direction.
"""

from __future__ import annotations

from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.llm.components import connected_components, local_labels
from riskforge.llm.vectors import is_usable, matrix, rotation
from riskforge.session import run_dir

BLOCKS = 4
# Filters that every vector meets at least, and vectors to a filter as the corpus grows.
FILTERS_PER_VECTOR = 24
VECTORS_PER_FILTER = 1024
# Buckets beyond this are compared in parts of this size, each pair of parts in a group of its own.
PART = 2048
TILE = 1024


class ProductCode:
    """Filter directions for vectors of ``size`` dimensions; ``count`` is how many there are at least."""

    def __init__(self, size: int, count: int, seed: int = 11):
        width = ceil(size / BLOCKS)
        words = ceil(count ** (1 / BLOCKS))
        rng = np.random.default_rng(seed)
        codes = rng.normal(size=(BLOCKS, words, width))
        self.codes = codes / np.linalg.norm(codes, axis=2, keepdims=True) / sqrt(BLOCKS)
        self.turn = rotation(size, seed)
        self.pad = width * BLOCKS - size
        share = min(0.5, FILTERS_PER_VECTOR / words**BLOCKS)
        self.cap = NormalDist(0, 1 / sqrt(size)).inv_cdf(1 - share)
        self.step = 0.25 / sqrt(size)

    def filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) of the filters whose cap holds each vector, by row.

        Vectors that few directions point to get wider caps until they meet
        enough filters too, so that their links are found as surely.
        """
        turned = np.pad(vectors @ self.turn, ((0, 0), (0, self.pad))).reshape(len(vectors), BLOCKS, -1)
        scores = np.einsum("nbw,bcw->nbc", turned, self.codes)
        waiting, cap, found = np.arange(len(vectors)), self.cap, []
        while len(waiting):
            row, code = self._above(scores[waiting], cap)
            enough = np.bincount(row, minlength=len(waiting)) >= FILTERS_PER_VECTOR
            found.append((waiting[row[enough[row]]], code[enough[row]]))
            waiting, cap = waiting[~enough], cap - self.step
        row, code = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(row, kind="stable")
        return row[order], code[order]

    def _above(self, scores: np.ndarray, cap: float) -> tuple[np.ndarray, np.ndarray]:
        """List decoding: extend sums of codewords block by block while they can still reach ``cap``."""
        best = scores.max(axis=2)
        rest = best[:, ::-1].cumsum(axis=1)[:, ::-1] - best
        row, code, total = np.arange(len(scores)), np.zeros(len(scores), np.int64), np.zeros(len(scores))
        for block in range(BLOCKS):
            sums = total[:, None] + scores[row, block]
            keep, word = np.nonzero(sums + rest[row, block][:, None] >= cap)
            row, code, total = row[keep], code[keep] * scores.shape[2] + word, sums[keep, word]
        return row, code


def _memberships(lists: pa.ListArray, own: int) -> np.ndarray:
    """A row for each vector and a column for each filter below ``own`` that some of them meet."""
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    filters = lists.flatten().to_numpy()
    row, filters = row[filters < own], filters[filters < own]
    names, column = np.unique(filters, return_inverse=True)
    members = np.zeros((len(lists), len(names)), np.float32)
    members[row, column] = 1
    return members[:, members.sum(axis=0) > 1]


def _compare(rows: pa.Table, threshold: float) -> dict[str, np.ndarray]:
    """Links within one bucket, or between two of its parts, that no earlier filter has shown."""
    own, vectors, keys = rows["filter"][0].as_py(), rows["unit"], rows["key"].to_numpy()
    vectors = matrix(vectors.combine_chunks())
    earlier = _memberships(rows["filters"].combine_chunks(), own)
    part, copies = rows["part"].to_numpy(), rows["copies"].to_numpy()
    across = part.min() != part.max()
    links, ends = np.zeros(len(rows), np.int64), []
    for i in range(0, len(rows), TILE):
        for j in range(i, len(rows), TILE):
            close = vectors[i : i + TILE] @ vectors[j : j + TILE].T >= threshold
            left, right = i + np.flatnonzero(close.any(axis=1)), j + np.flatnonzero(close.any(axis=0))
            close = close[left - i][:, right - j] & (left[:, None] < right)
            close &= earlier[left] @ earlier[right].T == 0
            a, b = np.nonzero(close)
            a, b = left[a], right[b]
            if across:
                a, b = a[part[a] != part[b]], b[part[a] != part[b]]
            links += np.bincount(a, copies[b], len(rows)).astype(np.int64) + np.bincount(b, copies[a], len(rows)).astype(np.int64)
            roots = local_labels(len(rows), a, b)
            ends.append(np.stack([np.arange(len(rows)), roots])[:, roots != np.arange(len(rows))])
    a, b = np.concatenate(ends, axis=1)
    roots = local_labels(len(rows), a, b)
    met = links > 0
    return {"key": keys[met], "links": links[met], "root": keys[roots][met]}


def near_duplicates(df: DataFrame, threshold: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links between vectors of equal label whose cosine is ``threshold`` or more, and their components.

    Returns one row for each row of ``df``: vec_id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest vec_id reachable by links) and ``kept``
    (the row has that vec_id).  Cosines are compared in double precision.

    Vectors that are null, all zero or hold null or non-finite components link
    with nothing, nor do rows without a label; they keep their own id.  Vectors
    of different length never link.  Equal vectors are compared once and counted
    as often as they occur, so copies cost nothing; a row whose id is null counts
    as a link but never names a component.  Other columns are left out.  An empty
    table gives an empty result.
    """
    spark = df.sparkSession
    rows = df.select(df[vec_id].cast("long").alias("vec_id"), df[vector].cast("array<double>").alias("vector"), df[label].alias("label"))
    usable = is_usable("vector") & F.col("label").isNotNull()
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("label", "vector")))
    distinct = (
        rows.where("key is not null")
        .groupBy("key")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("vector").alias("vector"), F.first("label").alias("label"))
    )
    wanted = rows.count() / VECTORS_PER_FILTER * FILTERS_PER_VECTOR

    def assign(batches):
        codes: dict[int, ProductCode] = {}
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                units = matrix(part["vector"])
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                if size not in codes:
                    codes[size] = ProductCode(size, max(256, wanted))
                row, code = codes[size].filters(units)
                begins = np.searchsorted(row, np.arange(len(units) + 1)).astype(np.int32)
                unit_lists = pa.ListArray.from_arrays(np.arange(0, units.size + 1, size, dtype=np.int32), units.ravel())
                columns = [part["key"], part["copies"], part["first_id"], part["group"], unit_lists, pa.ListArray.from_arrays(begins, code)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "copies", "first_id", "group", "unit", "filters"])

    folder = run_dir(spark, "cap_filters")
    (
        distinct.withColumn("group", F.xxhash64("label", F.size("vector")))
        .drop("label")
        .mapInArrow(assign, "key long, copies long, first_id long, group long, unit array<double>, filters array<long>")
        .write.parquet(f"{folder}/filters")
    )
    assigned = spark.read.parquet(f"{folder}/filters")

    placed = assigned.withColumn("filter", F.explode("filters"))
    crowded = placed.groupBy("group", "filter").count().where(F.col("count") > PART)
    crowded = crowded.select("group", "filter", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    placed = placed.join(crowded, ["group", "filter"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("part", F.pmod("key", F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = [F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]

    def compare(rows: pa.Table) -> pa.Table:
        return pa.table(_compare(rows, threshold))

    placed = placed.select("group", "filter", *pair, "part", "key", "copies", "unit", "filters")
    found = placed.groupBy("group", "filter", "low", "high").applyInArrow(compare, "key long, links long, root long")
    found.write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")

    components = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    nodes = (
        assigned.select("key", "copies", "first_id")
        .join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(components.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    named = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(named, "component").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = rows.select("vec_id", "key").join(nodes, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
