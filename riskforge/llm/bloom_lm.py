"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

A word is scored by how often it follows the word before it, and the less that
is known of the pair, the more by how often it occurs at all.  Word counts are
exact.  The count of a pair is kept as its level on a logarithmic scale: the
filter holds the pair together with every level up to its own.  Asking for level
1, 2, 3 and so on until the answer is no gives the count back, rounded down, so
that what follows a word adds up to no more than the word; a wrong yes is rare
and can only raise a count by a level.

The filter has room for every pair of words in the texts.  It is cut into
segments, which separate tasks fill.  While word counts and filter are small,
each machine gets them whole, as files that its workers map into memory together;
larger ones stay stored, and tasks read them in slices.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log, log2

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskforge.llm.batches import with_text_columns
from riskforge.llm.words import NON_SPACE, Words, mix, text_chunks
from riskforge.session import run_dir
from riskforge.sources.archive import _fs

# A level is this many times the one below it.
STEP = 2.0
PROBES = 6
BITS_PER_ENTRY = 12
# There are 2**8 segments, and more once each would get this many tokens.
SEGMENT_BITS = 8
SEGMENT_TOKENS = 1 << 20
# Texts are counted this many bytes at a time; the counts are added up after that.
COUNTED_AT_ONCE = 1 << 22
# Up to this many words and bytes, word counts and filter are held in memory.
COUNTS_IN_MEMORY = 8_000_000
FILTER_IN_MEMORY = 1 << 27
# A larger model is read in slices of this size, once for every so many bytes of text.
SLICE_BYTES = 1 << 24
TEXT_AT_ONCE = 1 << 24
ADDED = 0.1
# Weight, in words, of a word's overall probability against its bigram counts.
PRIOR = 50.0
END = np.uint64(0x5EED)
SCORES = T.StructType().add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")


def _tokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text's tokens begin."""
    words = Words(data, starts, NON_SPACE)
    return np.insert(words.hashes, words.offsets[1:], END), words.offsets + np.arange(len(words.offsets))


def _before(tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The token before each; an end stands before the first of a text."""
    before = np.concatenate([[END], tokens[:-1]])
    before[begins[:-1]] = END
    return before


def _bigrams(tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Each token with the one before it."""
    return mix(_before(tokens, begins) * np.uint64(5) + tokens)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counter(keys):
    """A function from batches of texts to the distinct keys of some texts at a time, in ascending order, and their counts."""

    def count(batches):
        for batch in batches:
            for row, end, _, _ in text_chunks(batch.column(0), COUNTED_AT_ONCE):
                found = np.concatenate([keys(data, starts) for _, _, data, starts in text_chunks(batch.column(0).slice(row, end - row))])
                found.sort()
                first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
                yield found[first], np.diff(np.append(first, len(found)))

    return count


class CountFilter:
    """The filter's bits: segment i, for keys that begin with i, is ``bits[starts[i]:starts[i + 1]]``."""

    def __init__(self, bits: np.ndarray, starts: np.ndarray):
        self.bits, self.starts = bits, starts

    @staticmethod
    def places(keys: np.ndarray, level: int, segment_bits: int | np.ndarray):
        """Bit positions, within its segment, of each key at a level: one array a probe."""
        seed = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
        step = (seed >> np.uint64(32)) | np.uint64(1)
        for probe in range(PROBES):
            yield (seed + np.uint64(probe) * step) % segment_bits

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 if the filter doesn't have it."""
        level, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        segment = (keys >> np.uint64(1) >> np.uint64(64 - (len(self.starts) - 1).bit_length())).astype(np.int64)
        base, size = self.starts[segment], (np.diff(self.starts)[segment] * 8).astype(np.uint64)
        for step in range(1, 64):
            held = np.ones(len(left), bool)
            for at in self.places(keys[left], step, size[left]):
                held &= (self.bits[base[left] + (at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            left = left[held]
            if len(left) == 0:
                break
            level[left] = step
        return level

    def counts(self, keys: np.ndarray) -> np.ndarray:
        level = self.levels(keys)
        return np.where(level > 0, STEP ** (level - 1.0), 0.0)


def filter_segments(df: DataFrame, count, segment_bits: int = SEGMENT_BITS) -> DataFrame:
    """``segment`` and ``bits`` of a filter with room for every key that ``count`` finds in batches of ``df``.

    ``count`` gives ascending keys and their counts; those of equal keys are added up.
    """

    def pack(batches):
        for keys, n in count(batches):
            segments = (keys >> np.uint64(64 - segment_bits)).view(np.int64)
            first = np.flatnonzero(np.append(True, segments[1:] != segments[:-1])[: len(segments)])
            spans = list(zip(first, np.append(first[1:], len(keys))))
            columns = [pa.array(segments[first]), *(pa.array([c[a:b].tobytes() for a, b in spans], pa.binary()) for c in (keys, n))]
            yield pa.RecordBatch.from_arrays(columns, names=["segment", "keys", "counts"])

    def fill(rows: pa.Table) -> pa.Table:
        keys, n = _summed(*(np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("counts", np.int64))))
        levels = np.floor(np.log(n) / log(STEP) + 1e-9).astype(np.int64) + 1
        size = max(64, ceil(int(levels.sum()) * BITS_PER_ENTRY / 8))
        bits = np.zeros(size * 8, bool)
        for step in range(1, int(levels.max()) + 1):
            for at in CountFilter.places(keys[levels >= step], step, np.uint64(size * 8)):
                bits[at] = True
        return pa.table({"segment": rows["segment"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    return df.mapInArrow(pack, "segment long, keys binary, counts binary").groupBy("segment").applyInArrow(fill, "segment long, bits binary")


def gather(segments: DataFrame, segment_bits: int = SEGMENT_BITS) -> CountFilter:
    """The whole filter in memory."""
    # A segment without keys still needs a place to look at.
    sizes = np.ones(1 << segment_bits, np.int64)
    for segment, size in segments.select("segment", F.length("bits")).collect():
        sizes[segment] = size
    starts = np.concatenate([[0], np.cumsum(sizes)])
    bits = np.zeros(starts[-1], np.uint8)
    for segment, part in segments.select("segment", "bits").toLocalIterator():
        bits[starts[segment] : starts[segment + 1]] = np.frombuffer(part, np.uint8)
    return CountFilter(bits, starts)


def build_filter(counts: DataFrame) -> CountFilter:
    """Put ``key`` and ``n`` into a filter in memory."""

    def read(batches):
        for batch in batches:
            yield _summed(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy())

    return gather(filter_segments(counts.select("key", "n"), read))


@dataclass
class Model:
    """``words`` is the table of exact word counts, ``pairs`` the filter's table of 2**``segment_bits`` segments."""

    words: DataFrame
    tokens: int
    distinct: int
    pairs: DataFrame
    segment_bits: int
    filter_bytes: int


def fit(df: DataFrame, text: str = "text") -> Model:
    """Count the words and bigrams of all texts; null texts count as empty."""
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "bloom_lm")
    texts = df.select(df[text].cast("string").alias("text"))

    def count_words(batches):
        for keys, n in _counter(lambda data, starts: _tokens(data, starts)[0])(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    texts.mapInArrow(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    tokens, distinct = words.agg(F.sum("n"), F.count("*")).first()
    segment_bits = max(SEGMENT_BITS, ceil(log2(max(1, tokens or 0) / SEGMENT_TOKENS)))
    pairs = _counter(lambda data, starts: _bigrams(*_tokens(data, starts)))
    filter_segments(texts, pairs, segment_bits).write.parquet(f"{folder}/pairs")
    segments = spark.read.parquet(f"{folder}/pairs")
    filter_bytes = segments.agg(F.sum(F.length("bits"))).first()[0] or 0
    return Model(words, tokens or 0, distinct, segments, segment_bits, filter_bytes)


def score(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Every text ends with an end token.  ``n_known`` counts tokens that the model
    has learned; ``base_score`` is the text's log10 probability from exact word
    counts alone, ``score`` that of the bigram model.  Null texts count as empty.
    Repeated rows stay; columns named as a result are replaced.
    """
    if model.distinct > COUNTS_IN_MEMORY or model.filter_bytes > FILTER_IN_MEMORY:
        return _score_by_slices(df, model, text)
    return _score_in_memory(df, model, text)


def _gather_words(model: Model) -> tuple[np.ndarray, np.ndarray]:
    """All words in ascending order with their counts, fetched piece by piece.

    The last key has no count of its own, so that every search ends at a key.
    """

    def pack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([c.to_numpy().tobytes()], pa.binary()) for c in batch.columns], names=["keys", "counts"])

    keys, counts, at = np.full(model.distinct + 1, 2**63 - 1), np.zeros(model.distinct + 1, np.int64), 0
    for some, n in model.words.select("key", "n").orderBy("key").mapInArrow(pack, "keys binary, counts binary").toLocalIterator():
        end = at + len(some) // 8
        keys[at:end], counts[at:end], at = np.frombuffer(some, np.int64), np.frombuffer(n, np.int64), end
    return keys, counts


def _sums(tokens: np.ndarray, begins: np.ndarray, total: float, count, count_pairs) -> list[pa.Array]:
    """For each text its tokens, known tokens, and log10 probability by words and by pairs.

    ``count`` and ``count_pairs`` give the counts of distinct words and pairs.
    """
    place, distinct = pd.factorize(np.append(tokens, END))
    n = count(distinct)[place]
    ends, n = n[-1], n[:-1]
    before = np.concatenate([[ends], n[:-1]])
    before[begins[:-1]] = ends
    place, distinct = pd.factorize(_bigrams(tokens, begins))
    # A pair is no more frequent than either of its words.
    together = np.minimum(count_pairs(distinct)[place], np.minimum(before, n))
    alone = (n + ADDED) / total
    follows = (together + PRIOR * alone) / (before + PRIOR)
    sums = [np.add.reduceat(v, begins[:-1]) for v in ((n > 0).astype(np.int64), np.log10(alone), np.log10(follows))]
    return [pa.array(v) for v in (np.diff(begins), *sums)]


def _share(spark: SparkSession, *arrays: np.ndarray) -> Callable[[], list[np.ndarray]]:
    """A function that gives tasks these arrays, which all workers of a machine hold in memory together."""
    folder, names = tempfile.mkdtemp(prefix="bloom_lm-"), [f"{uuid.uuid4().hex}.npy" for _ in arrays]
    # Executors fetch the files when their first task starts, so they stay until the program ends.
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    for name, array in zip(names, arrays):
        np.save(f"{folder}/{name}", array)
        spark.sparkContext.addFile(f"{folder}/{name}")
    return lambda: [np.asarray(np.load(SparkFiles.get(name), mmap_mode="r")) for name in names]


def _score_in_memory(df: DataFrame, model: Model, text: str) -> DataFrame:
    total = model.tokens + ADDED * (model.distinct + 1)
    held = gather(model.pairs, model.segment_bits)
    shared = _share(df.sparkSession, *_gather_words(model), held.bits, held.starts)

    def prepare():
        keys, counts, *filter_parts = shared()
        pairs = CountFilter(*filter_parts)

        def count(words):
            at = np.searchsorted(keys, words.view(np.int64))
            return np.where(keys[at] == words.view(np.int64), counts[at], 0)

        return lambda data, starts: _sums(*_tokens(data, starts), total, count, pairs.counts)

    return with_text_columns(df, text, SCORES, prepare)


def _slices(files: list[str]) -> Iterator[dict[int, list[bytes]]]:
    """Stored segments with their columns, about ``SLICE_BYTES`` at a time."""
    held, size = {}, 0
    for path in files:
        filesystem, p = _fs(path)
        with filesystem.open_input_file(p) as file:
            for batch in pq.ParquetFile(file, buffer_size=1 << 20).iter_batches(1):
                segment, *columns = (c[0].as_py() for c in batch.columns)
                held[segment], size = columns, size + batch.nbytes
                if size >= SLICE_BYTES:
                    yield held
                    held, size = {}, 0
    if held:
        yield held


def _look_up(files: list[str], segment_bits: int, keys: np.ndarray, find) -> np.ndarray:
    """What ``find`` gives for each key in the slice that holds its segment, 0 where there is none."""
    order = np.argsort(keys)
    keys, found = keys[order], np.zeros(len(keys))
    edges = np.searchsorted(keys >> np.uint64(64 - segment_bits), np.arange((1 << segment_bits) + 1, dtype=np.uint64))
    for held in _slices(files):
        asked = np.concatenate([np.arange(edges[s], edges[s + 1]) for s in held])
        if len(asked):
            found[order[asked]] = find(held, keys[asked])
    return found


def _score_by_slices(df: DataFrame, model: Model, text: str) -> DataFrame:
    """Each task takes many texts at once and reads the stored model past them, a slice at a time.

    Only the model moves, which is much smaller than the pairs of all texts.
    """
    bits, total = model.segment_bits, model.tokens + ADDED * (model.distinct + 1)
    folder = run_dir(df.sparkSession, "bloom_lm_words")

    def pack(rows: pa.Table) -> pa.Table:
        keys, n = _summed(rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy())
        return pa.table({"segment": rows["segment"][:1], **{c: pa.array([v.tobytes()], pa.binary()) for c, v in (("keys", keys), ("counts", n))}})

    words = model.words.select(F.shiftrightunsigned("key", 64 - bits).alias("segment"), "key", "n")
    words.groupBy("segment").applyInArrow(pack, "segment long, keys binary, counts binary").write.option("parquet.block.size", SLICE_BYTES).parquet(folder)
    word_files, pair_files = df.sparkSession.read.parquet(folder).inputFiles(), model.pairs.inputFiles()

    def find_words(held, asked):
        keys, counts = (np.concatenate([np.frombuffer(held[s][i], t) for s in sorted(held)]) for i, t in enumerate((np.uint64, np.int64)))
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        return np.where(keys[at] == asked, counts[at], 0)

    def find_pairs(held, asked):
        starts = np.cumsum([0, *(len(held[s][0]) if s in held else 0 for s in range(1 << bits))])
        return CountFilter(np.frombuffer(b"".join(held[s][0] for s in sorted(held)), np.uint8), starts).counts(asked)

    def prepare():
        count, count_pairs = (partial(_look_up, files, bits, find=find) for files, find in ((word_files, find_words), (pair_files, find_pairs)))
        return lambda data, starts: _sums(*_tokens(data, starts), total, count, count_pairs)

    return with_text_columns(df, text, SCORES, prepare, TEXT_AT_ONCE)
