"""Token ids of a corpus in compact files: patched frame-of-reference blocks with an index.

A file holds, in order:

* blocks of 1,024 ids: each id less the block's minimum, in as many bits as
  nine in ten of them need; ids that need more have their high bits in the
  block's exception list (positions, then high parts);
* the index: for each block its start, minimum, width and number of exceptions,
  and for each document its id and number of tokens;
* the numbers of blocks, documents and tokens.

Files are written by the tasks that hold the rows, under a name of their own for
every attempt; the manifest, which Spark commits, names the files that count.
"""

from __future__ import annotations

import io
import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskforge.llm.byte_bpe import worker_encoder
from riskforge.llm.words import text_chunks

BLOCK = 1024
PATCH_PERCENTILE = 90
_BLOCK_INDEX = np.dtype([("start", "<u8"), ("minimum", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
_DOC_INDEX = np.dtype([("doc_id", "<i8"), ("is_null", "u1"), ("tokens", "<u8")])
_TAIL = np.dtype([("blocks", "<u8"), ("docs", "<u8"), ("tokens", "<u8")])
READ_BLOCKS = 1024


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each value of each row, end to end."""
    octets = values.astype("<u4").view(np.uint8).reshape(*values.shape, 4)
    bits = np.unpackbits(octets, axis=-1, count=width, bitorder="little")
    return np.packbits(bits.reshape(len(values), -1), axis=-1, bitorder="little")


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(packed, axis=-1, count=BLOCK * width, bitorder="little").reshape(len(packed), BLOCK, width)
    octets = np.zeros((len(packed), BLOCK, 4), np.uint8)
    narrow = np.packbits(bits, axis=-1, bitorder="little")
    octets[..., : narrow.shape[-1]] = narrow
    return octets.view("<u4")[..., 0]


def encode_blocks(ids: np.ndarray, start: int) -> tuple[bytes, np.ndarray]:
    """Full blocks of ``ids`` (a multiple of 1,024) as bytes, and their index from ``start`` on."""
    blocks = ids.astype(np.uint32).reshape(-1, BLOCK)
    index = np.zeros(len(blocks), _BLOCK_INDEX)
    index["minimum"] = blocks.min(axis=1)
    rest = blocks - index["minimum"][:, None]
    needed = np.partition(rest, BLOCK * PATCH_PERCENTILE // 100, axis=1)[:, BLOCK * PATCH_PERCENTILE // 100]
    widths = np.maximum(1, np.ceil(np.log2(needed.astype(np.float64) + 1)).astype(np.int64))
    index["width"] = widths
    high = rest >> np.minimum(widths, 31)[:, None].astype(np.uint32)
    high[widths == 32] = 0
    index["exceptions"] = np.count_nonzero(high, axis=1)
    packed = {w: iter(_pack(rest[widths == w], w)) for w in np.unique(widths).tolist()}
    out = io.BytesIO()
    for i, width in enumerate(widths.tolist()):
        index["start"][i] = start + out.tell()
        out.write(next(packed[width]).tobytes())
        if index["exceptions"][i]:
            at = np.flatnonzero(high[i])
            out.write(at.astype("<u2").tobytes() + high[i][at].astype("<u4").tobytes())
    return out.getvalue(), index


def decode_blocks(data: bytes, index: np.ndarray) -> np.ndarray:
    """The ids of neighbouring blocks; ``data`` begins where the first of them does."""
    raw = np.frombuffer(data, np.uint8)
    starts = (index["start"] - index["start"][0]).astype(np.int64) if len(index) else np.zeros(0, np.int64)
    ids = np.zeros((len(index), BLOCK), np.uint32)
    for width in np.unique(index["width"]).tolist():
        own = np.flatnonzero(index["width"] == width)
        size = BLOCK * width // 8
        ids[own] = _unpack(raw[starts[own][:, None] + np.arange(size)], width)
    for i in np.flatnonzero(index["exceptions"]):
        n, width = int(index["exceptions"][i]), int(index["width"][i])
        at = int(starts[i]) + BLOCK * width // 8
        places = np.frombuffer(data, "<u2", n, at)
        ids[i, places] += np.frombuffer(data, "<u4", n, at + 2 * n) << np.uint32(width)
    return (ids + index["minimum"][:, None]).reshape(-1)


class TokenFile:
    """Writes one file, a run of documents at a time."""

    def __init__(self, stream):
        self.stream, self.size, self.tokens = stream, 0, 0
        self.blocks: list[np.ndarray] = []
        self.docs: list[np.ndarray] = []
        self.waiting = np.zeros(0, np.int32)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        docs = np.zeros(len(counts), _DOC_INDEX)
        docs["doc_id"] = doc_ids.fill_null(0).to_numpy(zero_copy_only=False)
        docs["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
        docs["tokens"] = counts
        self.docs.append(docs)
        self.tokens += len(ids)
        self.waiting = np.concatenate([self.waiting, ids])
        self._write(len(self.waiting) // BLOCK * BLOCK)

    def _write(self, n: int) -> None:
        data, index = encode_blocks(self.waiting[:n], self.size)
        self.stream.write(data)
        self.size += len(data)
        self.blocks.append(index)
        self.waiting = self.waiting[n:]

    def finish(self) -> None:
        if len(self.waiting):
            self.waiting = np.concatenate([self.waiting, np.repeat(self.waiting[-1:], -len(self.waiting) % BLOCK)])
            self._write(len(self.waiting))
        tail = np.zeros(1, _TAIL)
        tail[0] = (sum(map(len, self.blocks)), sum(map(len, self.docs)), self.tokens)
        for part in [*self.blocks, *self.docs, tail]:
            self.stream.write(part.tobytes())


def write_token_files(df: DataFrame, definition: str, folder: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """Encode whole texts, close each with ``end_id`` and write them in ascending order of ``doc_id``.

    ``folder`` is a URI that all executors share.  Returns the stored manifest,
    one row a file: file number in document order, path and tokens.  Null texts
    are empty and hold the end id alone; null ids come first; rows that share an
    id stay side by side.  Other columns are left out.  An empty table gives an
    empty manifest.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    keys = [F.col("doc_id"), F.xxhash64("text")]
    ordered = (
        df.select(df[doc_id].cast("long").alias("doc_id"), df[text].cast("string").alias("text"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("part", F.spark_partition_id())
    )

    def write(batches):
        encoder, file, part = worker_encoder(shared.value), None, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if file is None:
                filesystem, root = FileSystem.from_uri(folder)
                part = batch.column(2)[0].as_py()
                path = f"part-{part:06d}-{uuid.uuid4().hex}.tokens"
                filesystem.create_dir(root, recursive=True)
                stream = filesystem.open_output_stream(f"{root}/{path}")
                file = TokenFile(stream)
            for row, end, data, starts in text_chunks(batch.column(1)):
                ids, begins = encoder(data, starts)
                ids = np.insert(ids, begins[1:], end_id)
                file.add(batch.column(0).slice(row, end - row), ids, np.diff(begins) + 1)
        if file is not None:
            file.finish()
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "tokens": [file.tokens]})

    manifest = f"{folder}/manifest"
    ordered.mapInArrow(write, "part int, path string, tokens long").write.parquet(manifest)
    return spark.read.parquet(manifest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``: doc_id, ``start`` and ``tokens``.

    ``start`` counts the tokens of all documents before it; ``tokens`` holds its
    ids as little-endian unsigned 32-bit integers, the end id included.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row a file: small enough for one running sum.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.withColumn("start", F.coalesce(before, F.lit(0)))

    def read(batches):
        for batch in batches:
            filesystem, root = FileSystem.from_uri(folder)
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with filesystem.open_input_file(f"{root}/{path}") as file:
                    yield from _documents(file, start)

    # A number keeps Spark from merging the few small rows into one task.
    return files.select("path", "start").repartition(max(1, manifest.count()), "path").mapInArrow(read, "doc_id long, start long, tokens binary")


def _documents(file, start: int):
    tail = np.frombuffer(file.read_at(_TAIL.itemsize, file.size() - _TAIL.itemsize), _TAIL)[0]
    docs_size, blocks_size = int(tail["docs"]) * _DOC_INDEX.itemsize, int(tail["blocks"]) * _BLOCK_INDEX.itemsize
    docs_at = file.size() - _TAIL.itemsize - docs_size
    docs = np.frombuffer(file.read_at(docs_size, docs_at), _DOC_INDEX)
    blocks = np.frombuffer(file.read_at(blocks_size, docs_at - blocks_size), _BLOCK_INDEX)
    stops = np.append(blocks["start"], docs_at - blocks_size).astype(np.int64)
    ends = np.cumsum(docs["tokens"]).astype(np.int64)
    begins = ends - docs["tokens"].astype(np.int64)
    doc = 0
    while doc < len(docs):
        # As many documents as fit a run of blocks, one at least.
        stop = max(doc + 1, int(np.searchsorted(ends, begins[doc] + READ_BLOCKS * BLOCK, side="right")))
        first, last = begins[doc] // BLOCK, -(-ends[stop - 1] // BLOCK)
        ids = decode_blocks(file.read_at(int(stops[last] - stops[first]), int(stops[first])), blocks[first:last])
        ids = ids[begins[doc] - first * BLOCK : ends[stop - 1] - first * BLOCK].astype("<u4")
        edges = np.append(begins[doc:stop], ends[stop - 1]) - begins[doc]
        own = docs[doc:stop]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(own["doc_id"].astype(np.int64), mask=own["is_null"].astype(bool)),
                pa.array(start + begins[doc:stop]),
                pa.array([ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
            ],
            names=["doc_id", "start", "tokens"],
        )
        doc = stop
