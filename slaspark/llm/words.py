"""Words and rolling hashes of Arrow text columns, computed on the UTF-8 bytes.

Texts stay in Arrow's flat byte buffer: words are (start, end) byte ranges and
every hash is a Rabin-Karp polynomial modulo 2**64 taken from prefix sums, so a
batch of documents needs no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of text hashed at once; bounds the memory of the prefix sums.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Every ASCII byte but letters and digits, for words without their punctuation.
NOT_ALPHANUMERIC = (_BYTES < 128) & ~np.array([chr(b).isalnum() for b in _BYTES])
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for ascending starts and ends; equal slices hash alike."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + SLICE_BYTES, side="right")))
        n = int(ends[to - 1]) - low
        size = max(SLICE_BYTES, 1 << n.bit_length())
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((values[low : low + n].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[:n], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * _powers(_INVERSE, size + 1)[a]
        at = to
    return mix(out)


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    data: np.ndarray  #: the UTF-8 bytes of all texts, one after the other
    offsets: np.ndarray  #: byte range of text i: offsets[i] to offsets[i + 1]
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    first: np.ndarray  #: words of text i: first[i] to first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return rolling_hashes(self.data, self.starts, self.ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies within one text."""
        n = np.maximum(self.counts - size + 1, 0)
        begin = np.repeat(self.first[:-1] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return begin, rolling_hashes(hashes, begin, begin + size)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and its n + 1 offsets; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.chunked_array([c.cast(pa.large_string()) for c in texts.chunks], pa.large_string()).combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Find the words of each text, optionally after turning A-Z into a-z.  Nulls have none."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def slices(table: pa.Table | pa.RecordBatch, column: str = "text", size: int = 8 * SLICE_BYTES) -> Iterator[pa.Table | pa.RecordBatch]:
    """Cut a table into runs of rows with about ``size`` bytes of text, or one longer text."""
    _, offsets = text_bytes(table.column(column))
    at = 0
    while at < table.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield table.slice(at, to - at)
        at = to
