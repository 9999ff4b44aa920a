"""Words of many texts as 64-bit hashes, computed on whole Arrow columns at once.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes hashed at once.
STEP = 4 << 20

_random = np.random.default_rng(20240229)
_CODE = _random.integers(1, 2**63, 256, dtype=np.int64).astype(U64) | U64(1)
_CODE[[0x20, *range(0x09, 0x0E)]] = 0
_CODE[ord("A"):ord("Z") + 1] = _CODE[ord("a"):ord("z") + 1]
_POWER = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, U64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


@dataclass
class Words:
    """Words of a batch of texts: hashes, byte offsets, and where each text begins."""

    hashes: np.ndarray
    starts: np.ndarray
    """Offset of each word's first byte in ``data``."""
    bounds: np.ndarray
    """Words of text k: bounds[k] to bounds[k + 1]."""
    offsets: np.ndarray
    """Bytes of text k: offsets[k] to offsets[k + 1]."""
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array) -> Words:
    """Hash the words of each text."""
    data, offsets = text_bytes(texts)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    inside = _CODE[data] != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), U64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + STEP)))
        end = starts[high] if high < len(starts) else len(data)
        own = starts[low:high] - starts[low]
        place = np.arange(end - starts[low]) - np.repeat(own, np.diff(np.r_[own, end - starts[low]]))
        code = _CODE[data[starts[low]:end]] * _POWER[place & 0xFFFF]
        hashes[low:high] = np.add.reduceat(code, own)
        low = high
    return Words(mix(hashes), starts, np.searchsorted(starts, offsets), offsets, data)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by its first word; texts aren't told apart."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, U64)
    for k in range(size):
        out = (out + hashes[k:k + n]) * U64(0x9E3779B97F4A7C15)
    return mix(out)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that none holds more than ``most`` bytes of text, or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high
