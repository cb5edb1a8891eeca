"""Nearest neighbours by inner product with randomly rotated one-bit codes.

A vector is turned at random and kept as the signs of its components, packed,
with two scalars: one that corrects the inner product estimated from the signs,
and one that bounds the estimate's error.  For each query only the vectors whose
upper bound reaches the k-th best lower bound are compared in full.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.llm.vectors import is_usable, matrix, rotation

SEED = 29
# Standard errors on either side of an estimate; 3 miss about one neighbour in a thousand.
BOUND = 3.0
ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048
TILE = 256


def signs(packed: np.ndarray, size: int) -> np.ndarray:
    """Packed codes as rows of -1 and 1, scaled to unit length."""
    bits = np.unpackbits(packed, axis=1, count=size).astype(np.float32)
    return (2 * bits - 1) / np.float32(sqrt(size))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the turned vectors, correction factors and standard errors."""
    turned = vectors @ turn
    norms = np.linalg.norm(vectors, axis=1)
    packed = np.packbits(turned > 0, axis=1)
    fit = np.abs(turned).sum(axis=1) / sqrt(vectors.shape[1]) / norms
    error = np.sqrt(np.maximum(0, 1 - fit**2)) / fit / sqrt(max(1, vectors.shape[1] - 1))
    return packed, norms / fit, norms * error


def _search(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows of a block for each query of a block."""
    asked, wanted = queries["vec_id"].to_numpy(), matrix(queries["vector"].combine_chunks())
    ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["vector"].combine_chunks())
    size = vectors.shape[1]
    codes = signs(np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(ids), -1), size)
    scale, error = (rows[c].to_numpy().astype(np.float32) for c in ("scale", "error"))
    turned = (wanted @ rotation(size, SEED)).astype(np.float32)
    lengths = np.linalg.norm(wanted, axis=1).astype(np.float32)
    query, found, scores = [], [], []
    for first in range(0, len(asked), TILE):
        estimate = turned[first : first + TILE] @ codes.T * scale
        margin = BOUND * lengths[first : first + TILE, None] * error
        lower = np.where(asked[first : first + TILE, None] == ids, -np.inf, estimate - margin)
        least = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(lower), -np.inf)
        for i, floor in enumerate(least):
            near = np.flatnonzero((estimate[i] + margin[i] >= floor) & (ids != asked[first + i]))
            # Summed row by row, so that equal vectors score exactly the same.
            score = (vectors[near] * wanted[first + i]).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            query.append(np.full(len(best), asked[first + i]))
            found.append(ids[near[best]])
            scores.append(score[best])
    return pa.table({"query_id": np.concatenate(query), "vec_id": np.concatenate(found), "score": np.concatenate(scores)})


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, never the query's own id.

    Returns query_id, ``rank`` from 1, vec_id and ``score`` (the inner product in
    double precision); equal scores go to the smaller vec_id.  All queries meet
    all rows, block by block, and a block hands on k rows a query at most.

    Vectors that are null, all zero or hold null or non-finite components, and
    rows without an id, take no part.  Vectors are compared with those of the
    same length.  Repeated rows are candidates each; a repeated query id is
    asked once.  Queries with fewer than k candidates get all of them.  Other
    columns are left out; empty tables give an empty result.
    """

    def clean(df: DataFrame) -> DataFrame:
        df = df.select(df[vec_id].cast("long").alias("vec_id"), df[vector].cast("array<double>").alias("vector"))
        return df.where(is_usable("vector") & F.col("vec_id").isNotNull()).withColumn("size", F.size("vector"))

    def code(batches):
        for batch in batches:
            lengths = batch["size"].to_numpy()
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                packed, scale, error = encode(matrix(part["vector"]), rotation(size, SEED))
                new = [pa.array([c.tobytes() for c in packed], pa.binary()), pa.array(scale), pa.array(error)]
                yield pa.RecordBatch.from_arrays(part.columns + new, names=batch.schema.names + ["code", "scale", "error"])

    rows, queries = clean(rows), clean(queries).groupBy("vec_id").agg(F.min(F.struct("size", "vector")).alias("first")).select("vec_id", "first.vector", "first.size")
    row_blocks = max(1, ceil(rows.count() / ROWS_PER_BLOCK))
    query_blocks = max(1, ceil(queries.count() / QUERIES_PER_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    coded = rows.mapInArrow(code, "vec_id long, vector array<double>, size int, code binary, scale double, error double")
    coded = coded.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    asked = queries.withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if len(left) == 0 or len(right) == 0:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _search(left, right, k)

    keys = ["size", "row_block", "query_block"]
    found = asked.groupBy(*keys).cogroup(coded.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
