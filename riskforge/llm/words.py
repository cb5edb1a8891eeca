"""Words of many texts at once: spans, 64-bit hashes and shingles over Arrow string buffers.

A batch of texts is one UTF-8 byte buffer, so a table of 256 byte classes finds
every word without a Python loop.  Bytes of 0x80 and above always belong to
words, which makes the byte rule equal to the character rule.  A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def class_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Words are runs of anything but white space.
NON_SPACE = class_table(b"\x20\x09\x0a\x0b\x0c\x0d")
# Words are runs of ASCII letters and digits and of any character beyond ASCII.
ALPHANUMERIC = class_table(bytes(b for b in range(128) if not chr(b).isalnum()))

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))


@lru_cache(maxsize=4)
def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base)]), dtype=np.uint64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hash of each ``data[start:end]``, from one running sum over ``data``.

    The sum weighs byte i with M**-i, so a span's part of it, multiplied by
    M**start, no longer depends on where the span stands.
    """
    room = 1 << max(18, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_INVERSE, room)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_MULTIPLIER, room)[starts])


class Words:
    """The words of a run of texts: ``hashes`` and byte spans, and where each text's words begin.

    ``offsets[i]:offsets[i + 1]`` are the words of text i.  A null text has none.
    """

    def __init__(self, data: np.ndarray, text_starts: np.ndarray, word_bytes: np.ndarray):
        data = _LOWER[data]
        inside = word_bytes[data]
        # A word also ends where its text does.
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = text_starts[text_starts < len(data)]
        begins[edges] = inside[edges]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        last = edges[edges > 0] - 1
        closes[last] = inside[last]
        self.data = data
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(closes) + 1
        self.offsets = np.searchsorted(self.starts, text_starts)
        self.hashes = hash_spans(data, self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_ids(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of about ``chunk_bytes``: (first row, end row, bytes, text starts).

    Text starts are relative to the bytes and end with their number.  One text
    is never cut, however long; null texts have no bytes.
    """
    if len(column) == 0:
        return
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the position of their text.

    A text with fewer words has one shingle of all of them; without words, none.
    """
    n = len(words.hashes)
    counts, firsts = words.counts, words.offsets[:-1]
    total = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        total = mix(total * _MULTIPLIER + words.hashes[k : n - size + 1 + k]) if len(total) else total
    texts = words.text_ids()
    whole = np.flatnonzero(texts[: len(total)] == texts[size - 1 :][: len(total)]) if len(total) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    extra = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        extra[more] = mix(extra[more] * _MULTIPLIER + words.hashes[firsts[short[more]] + k])
    return np.concatenate([total[whole], mix(extra + np.uint64(size))]), np.concatenate([texts[whole], short])


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text in ascending order, and where each text's begin."""
    hashes, texts = shingles(words, size)
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    hashes, texts = hashes[first], texts[first]
    return hashes, np.searchsorted(texts, np.arange(len(words.offsets)))
