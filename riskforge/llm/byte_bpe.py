"""Byte-level BPE over whole documents: ids, the characters they cover, and back to bytes.

The merges run in the ``tokenizers`` library.  Text is cut where no token can
reach across: before a space with printing ASCII on one side, and between an
ASCII letter and ASCII punctuation.  Each distinct piece is encoded once and its
ids are copied to all its places; the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import json
import os
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from riskforge.llm.batches import Compute, kept_for_stage, with_text_columns
from riskforge.llm.words import hash_spans

# Split pattern of the rank files; the same as the ByteLevel pre-tokenizer's own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct pieces whose ids a Python worker keeps before it starts anew (about 40 bytes each).
CACHED_PIECES = 1_000_000

_PRINTING = np.zeros(256, dtype=bool)
_PRINTING[0x21:0x7F] = True
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printing Latin-1 bytes stand for themselves; the others take the characters
    from U+0100 on, in order.
    """
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printing]
    return {b: chr(b) for b in printing} | {b: chr(256 + i) for i, b in enumerate(others)}


def _merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge gives ``token``: what merging by lower ranks leaves."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = pairs.index(min(pairs))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def read_vocabulary(path: str) -> str:
    """A tokenizer's definition as JSON, from a tokenizers ``.json`` or a ``.tiktoken`` rank file."""
    if not path.endswith(".tiktoken"):
        with open(path, encoding="utf-8") as file:
            return file.read()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    characters = byte_characters()
    spell = lambda token: "".join(characters[b] for b in token)
    merges = [[spell(part) for part in _merge_of(token, ranks)] for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": True}
    model = {"type": "BPE", "vocab": {spell(token): rank for token, rank in ranks.items()}, "merges": merges}
    return json.dumps({"version": "1.0", "added_tokens": [], "pre_tokenizer": level, "decoder": level, "model": model})


class Encoder:
    """Encodes runs of texts; keeps the ids of the pieces it has met, by hash in ascending order."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [array("i", e.ids) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.begins = np.insert(self.begins, at, (len(self.ids) + np.cumsum(sizes) - sizes)[order])
        self.sizes = np.insert(self.sizes, at, sizes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.int32)])

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's begin (ending with their number)."""
        if len(data) == 0:
            return np.zeros(0, np.int32), np.zeros(len(starts), np.int64)
        cut = np.zeros(len(data) + 1, dtype=bool)
        printing = _PRINTING[data]
        cut[1 : len(data) - 1] = (data[1:-1] == 0x20) & (printing[:-2] | printing[2:])
        cut[1 : len(data)] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        cut[starts] = True
        edges = np.flatnonzero(cut)
        place, hashes = pd.factorize(hash_spans(data, edges[:-1], edges[1:]))
        if len(self.hashes) > CACHED_PIECES:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, ~hashes[-1:])[at] != hashes)
        if len(new):
            first = np.zeros(len(hashes), np.int64)
            first[place[::-1]] = np.arange(len(place))[::-1]
            text = data.tobytes()
            spans = zip(edges[first[new]].tolist(), edges[first[new] + 1].tolist())
            self._learn(hashes[new], [text[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.hashes, hashes)
        counts = self.sizes[at][place]
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
        ids = self.ids[np.repeat(self.begins[at][place] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(edges, starts)]


def worker_encoder(definition: str) -> Encoder:
    """The encoder of this Python worker, which keeps its pieces for the tasks of one stage."""
    # A task has one core; more threads would only hold memory of their own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return kept_for_stage(lambda: Encoder(definition))


class Decoder:
    """Turns ids into bytes through the vocabulary's byte table."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        byte_of = {c: b for b, c in byte_characters().items()}
        added = {i: token.content for i, token in tokenizer.get_added_tokens_decoder().items()}
        vocabulary = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        tokens = [b""] * (max(vocabulary, default=-1) + 1)
        for i, token in vocabulary.items():
            tokens[i] = added[i].encode() if i in added else bytes(byte_of[c] for c in token)
        self.sizes = np.array([len(t) for t in tokens] or [0], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __call__(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and where each id's begin (ending with their number)."""
        sizes = self.sizes[ids]
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
        return self.bytes[np.repeat(self.starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def character_starts(data: np.ndarray, token_starts: np.ndarray) -> np.ndarray:
    """The character that holds each token's first byte, counted over ``data``.

    A character split between tokens counts for each of them.
    """
    leads = np.cumsum((data & 0xC0) != 0x80)
    return leads[token_starts] - 1


_IDS = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))])


def encode(df: DataFrame, definition: str, text: str = "text", offsets: bool = False) -> DataFrame:
    """``df`` with ``ids``, the token ids of its whole texts, and with ``offsets`` also ``char_starts``.

    ``definition`` comes from :func:`read_vocabulary`.  No special tokens are
    added, and their spellings in a text are ordinary text.  ``char_starts``
    has the position of the character that holds each token's first byte.
    Null and empty texts have no ids.  Repeated rows stay.  Columns named as a
    result are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    fields = T.StructType(_IDS.fields + [T.StructField("char_starts", T.ArrayType(T.IntegerType()))] * offsets)

    def prepare() -> Compute:
        encoder = worker_encoder(shared.value)
        decoder = Decoder(shared.value) if offsets else None

        def compute(data: np.ndarray, starts: np.ndarray) -> list[pa.Array]:
            ids, begins = encoder(data, starts)
            lists = [pa.ListArray.from_arrays(begins.astype(np.int32), ids)]
            if offsets:
                token_bytes = decoder.sizes[ids]
                at = character_starts(data, np.cumsum(token_bytes) - token_bytes) if len(ids) else ids
                firsts = np.repeat(at[begins[:-1][np.diff(begins) > 0]], np.diff(begins)[np.diff(begins) > 0])
                lists.append(pa.ListArray.from_arrays(begins.astype(np.int32), (at - firsts).astype(np.int32)))
            return lists

        return compute

    return with_text_columns(df, text, fields, prepare)


def decode(df: DataFrame, definition: str, ids: str = "ids") -> DataFrame:
    """``df`` with ``decoded``, the bytes of its token ids, and ``split_bytes``.

    ``split_bytes`` counts the bytes at the end that begin a character whose
    rest is missing, as where ids were cut within a character: a reader carries
    them over to the next part.  Null lists give empty bytes; null ids are
    skipped.  Columns named as a result are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    kept = df.withColumn("_ids", df[ids].cast("array<int>")).drop("decoded", "split_bytes")
    fields = [f for f in kept.schema.fields if f.name != "_ids"]
    fields += [T.StructField("decoded", T.BinaryType()), T.StructField("split_bytes", T.IntegerType())]
    schema = T.StructType(fields)

    def run(batches):
        decoder = Decoder(shared.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                lists = part.column(part.num_columns - 1)
                texts, split = [], []
                for values in lists:
                    ids = values.values.drop_null().to_numpy(zero_copy_only=False) if values.is_valid else np.zeros(0, np.int32)
                    text = decoder(ids)[0].tobytes()
                    texts.append(text)
                    split.append(split_tail(text))
                new = [pa.array(texts, pa.binary()), pa.array(split, pa.int32())]
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + new, names=schema.names)

    return kept.mapInArrow(run, schema)


def split_tail(text: bytes) -> int:
    """How many bytes at the end of ``text`` begin a UTF-8 character that isn't complete."""
    for back in range(1, min(3, len(text)) + 1):
        byte = text[-back]
        if byte >= 0xC0:
            needed = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
            return back if needed > back else 0
        if byte < 0x80:
            return 0
    return 0
