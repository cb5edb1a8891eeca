"""The best documents for each of many queries, by weighted terms.

Documents are searched in segments.  In each, the list of documents with a term
is clustered into blocks of similar ones, and a block has a summary: for every
term the highest weight among its documents.  A summary gives a bound on what any
document of the block can score; only blocks whose bound reaches the scores
already found are scored in full, so nothing is missed.

Lists are visited from a query's rarest term to its commonest.  Documents that
come up first in a later list hold none of the earlier terms, so a summary only
needs its own term and commoner ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.llm.words import ALPHANUMERIC, Words, text_chunks
from riskforge.session import run_dir

# Terms of the queries that are searched for in one pass over the documents.
TERMS_AT_ONCE = 200_000
# A segment has about this many documents times terms (a byte each).
CELLS = 1 << 24
# Documents in a block, on average, and numbers that stand for one when blocks are formed.
BLOCK = 64
SKETCH = 16
# The scores found among one in so many documents are the first ones to reach.
SAMPLE = 64
# Stands for a missing document id: behind all others.
NO_ID = 2**63 - 1


@dataclass
class Queries:
    """Queries ``ids[i]`` with the terms ``terms[starts[i]:starts[i + 1]]``, positions in ``vocabulary`` (hashes in order)."""

    ids: pa.Array
    vocabulary: np.ndarray
    terms: np.ndarray
    starts: np.ndarray


def _item_terms(batches):
    for batch in batches:
        for row, end, data, starts in text_chunks(batch.column(1)):
            words = Words(data, starts, ALPHANUMERIC)
            ids = batch.column(0).slice(row, end - row).take(pa.array(words.text_ids()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(words.hashes.view(np.int64))], names=["item_id", "term"])


def _gather_queries(items: DataFrame) -> Queries:
    found = items.toArrow()
    lists = found["terms"].combine_chunks()
    hashes = lists.flatten().to_numpy().view(np.uint64)
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    return Queries(found["item_id"].combine_chunks(), vocabulary, terms, np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]))


def _count_terms(batches, vocabulary: np.ndarray):
    """For each text with words: their number, the vocabulary's terms in it and how often each occurs."""
    for batch in batches:
        for row, end, data, starts in text_chunks(batch.column(1)):
            words = Words(data, starts, ALPHANUMERIC)
            at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = vocabulary[at] == words.hashes
            keys, counts = np.unique(words.text_ids()[known] * len(vocabulary) + at[known], return_counts=True)
            text, term = np.divmod(keys, len(vocabulary))
            offsets = np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, v.astype(np.int32)) for v in (term, counts)]
            whole = pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(words.counts), *lists], names=["doc_id", "n", "terms", "counts"])
            yield whole.filter(pa.array(words.counts > 0))


@dataclass
class Weights:
    """Each term's weight, and the numbers of all documents and of all their terms."""

    terms: np.ndarray
    documents: int
    length: int

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term that occurs ``count`` times adds to the score of a document of ``length`` terms."""
        norm = 10 + 90 * length * self.documents // self.length
        return self.terms[term] * (1_000_000_000 * count // (1000 * count + 8 * norm))


class Segment:
    """Some documents with blocked lists; terms are numbered from the rarest here to the commonest."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.ids, self.offsets = ids, offsets
        self.known, code, frequency = np.unique(terms, return_inverse=True, return_counts=True)
        by_frequency = np.argsort(frequency, kind="stable")
        self.number = np.empty(len(self.known), np.int64)
        self.number[by_frequency] = np.arange(len(self.known))
        self.terms, self.impacts = self.number[code], impacts
        self.most = np.zeros(len(self.known), np.int64)
        np.maximum.at(self.most, self.terms, impacts)
        # Summaries have a byte a term, rounded up so that bounds hold.
        self.scale = np.maximum(1, -(-self.most // 255))
        documents = np.repeat(np.arange(len(ids)), np.diff(offsets))
        rows = np.zeros((len(ids), len(self.known)), np.uint8)
        rows[documents, self.terms] = -(-impacts // self.scale[self.terms])
        sketches = rows.astype(np.float32) @ np.random.default_rng(3).standard_normal((len(self.known), SKETCH), np.float32)
        sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        members = documents[np.argsort(self.terms, kind="stable")]
        ends = np.cumsum(frequency[by_frequency])
        self.lists = [self._blocks(members[end - n : end], rows[:, term:], sketches) for term, (n, end) in enumerate(zip(frequency[by_frequency], ends))]

    @staticmethod
    def _blocks(members: np.ndarray, rows: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list's documents block by block, where each block begins (and the end), and the summaries."""
        own = sketches[members]
        nearest = np.argmax(own @ own[:: BLOCK].T, axis=1)
        order = np.argsort(nearest, kind="stable")
        members, nearest = members[order], nearest[order]
        begins = np.flatnonzero(np.append(True, nearest[1:] != nearest[:-1]))
        return members, np.append(begins, len(members)), np.maximum.reduceat(rows[members], begins, axis=0)

    def scores(self, documents: np.ndarray, asked: np.ndarray) -> np.ndarray:
        sizes = self.offsets[documents + 1] - self.offsets[documents]
        begins = np.cumsum(sizes) - sizes
        at = np.repeat(self.offsets[documents] - begins, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(self.impacts[at] * asked[self.terms[at]], begins)

    def search(self, terms: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of these documents and those found before (``scores``, ``ids``, best first)."""
        at = np.minimum(np.searchsorted(self.known, terms), len(self.known) - 1)
        terms = np.sort(self.number[at[self.known[at] == terms]])
        asked, seen = np.zeros(len(self.known), bool), np.zeros(len(self.ids), bool)
        asked[terms] = True
        left = np.cumsum(self.most[terms][::-1])[::-1]
        for place, term in enumerate(terms):
            least = max(floor, int(scores[k - 1]) if len(scores) >= k else 1)
            if left[place] < least:
                break
            members, edges, summaries = self.lists[term]
            bounds = summaries[:, terms[place:] - term] @ self.scale[terms[place:]]
            hopeful = np.repeat(bounds >= least, np.diff(edges))
            documents = members[hopeful & ~seen[members]]
            if len(documents) == 0:
                continue
            seen[documents] = True
            found = self.scores(documents, asked)
            good = found >= least
            scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, self.ids[documents[good]]])
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
        return scores, ids


def _segments(batches, weights: Weights):
    """Segments of consecutive rows, whatever their batches."""
    size, waiting, rows = max(1, CELLS // len(weights.terms)), [], 0

    def build(table: pa.Table) -> Segment:
        lists = [table[c].combine_chunks() for c in ("terms", "counts")]
        sizes = lists[0].value_lengths().to_numpy()
        terms, counts = (v.flatten().to_numpy().astype(np.int64) for v in lists)
        impacts = weights.impacts(terms, counts, np.repeat(table["n"].to_numpy(), sizes))
        return Segment(table["doc_id"].to_numpy(), np.concatenate([[0], np.cumsum(sizes)]), terms, impacts)

    for batch in batches:
        for part in (batch.slice(row, size) for row in range(0, batch.num_rows, size)):
            if rows + part.num_rows > size:
                yield build(pa.Table.from_batches(waiting))
                waiting, rows = [], 0
            waiting, rows = [*waiting, part], rows + part.num_rows
    if rows:
        yield build(pa.Table.from_batches(waiting))


def _best(counted: DataFrame, shared, k: int, floors: np.ndarray) -> DataFrame:
    """``number`` (of the query), ``doc_id`` and ``score``: all that can be among the ``k`` best, a few rows a task."""

    def search(batches):
        queries, weights = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries.ids)
        for segment in _segments(batches, weights):
            for i, (scores, ids) in enumerate(best):
                best[i] = segment.search(queries.terms[queries.starts[i] : queries.starts[i + 1]], scores, ids, k, int(floors[i]))
        number = np.repeat(np.arange(len(best)), [len(ids) for _, ids in best])
        scores, ids = (np.concatenate([none, *(b[c] for b in best)]) for c in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids), pa.array(scores)], names=["number", "doc_id", "score"])

    # Documents without a term of any query only count towards the statistics.
    held = counted.where(F.size("terms") > 0)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    return held.mapInArrow(search, "number long, doc_id long, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(df: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, ``rank`` (from 1), doc_id (long) and ``score``.

    Terms are runs of letters and digits, A-Z as a-z.  A term weighs the more the
    fewer documents hold it; in a document it counts the more the oftener it
    occurs and the shorter the document is.  All sums are exact integers.

    Only scores above 0 count; equal ones rank by doc_id, missing ids last.
    Repeated documents rank each.  Items that share an id are one item with all
    their terms, and one without terms finds nothing, like a null or empty text.
    Other columns are left out; with an empty table on either side the result is empty.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "ranked_search")
    texts = df.select(F.coalesce(df[doc_id].cast("long"), F.lit(NO_ID)).alias("doc_id"), df[text].cast("string").alias("text"))
    kind = items.schema[item_id].dataType.simpleString()
    asked = items.select(items[item_id].alias("item_id"), items[item_text].cast("string").alias("text"))
    asked = asked.mapInArrow(_item_terms, f"item_id {kind}, term long").groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    asked.write.parquet(f"{folder}/items")
    asked = spark.read.parquet(f"{folder}/items")
    passes = ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / TERMS_AT_ONCE)

    results = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for turn in range(passes):
        queries = _gather_queries(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn))
        if len(queries.ids) == 0:
            continue
        vocabulary = spark.sparkContext.broadcast(queries.vocabulary)
        counted = texts.mapInArrow(lambda b, v=vocabulary: _count_terms(b, v.value), "doc_id long, n long, terms array<int>, counts array<int>")
        counted.write.parquet(f"{folder}/{turn}")
        counted = spark.read.parquet(f"{folder}/{turn}")
        documents, length = counted.agg(F.count("*"), F.sum("n")).first()
        frequency = np.zeros(len(queries.vocabulary), np.int64)
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        frequency[held["term"].to_numpy()] = held["count"].to_numpy()
        weights = np.array([int(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
        shared = spark.sparkContext.broadcast((queries, Weights(weights, documents, length or 1)))

        floors = np.ones(len(queries.ids), np.int64)
        some = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
        reached = _best(some, shared, k, floors).where(F.col("rank") == k).toArrow()
        floors[reached["number"].to_numpy()] = reached["score"].to_numpy()
        best = _best(counted, shared, k, floors)
        numbers = spark.createDataFrame(pa.table({"number": np.arange(len(queries.ids)), "item_id": queries.ids}))
        named = best.join(F.broadcast(numbers), "number")
        results.append(named.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found
