"""Words of whole batches of texts in numpy: where they are, and a hash for any run of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time.
SLICE_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that near ones differ in all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class RunHashes:
    """Hashes of any run of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(BASE, len(values)), out=self.sums[1:])
        self.back = _powers(_INVERSE, len(values) + 1)

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def byte_hashes(data: np.ndarray) -> RunHashes:
    """Hashes of any run of the bytes of ``data``."""
    return RunHashes(_BYTE[data])


def bounds(word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of ``word`` bytes that no text boundary in ``offsets`` cuts."""
    cut = np.zeros(len(word) + 1, bool)
    cut[offsets] = True
    edge = np.zeros(len(word) + 1, bool)
    edge[1:-1] = word[:-1] & word[1:] & ~cut[1:-1]  # inside a word
    return np.flatnonzero(word & ~edge[:-1]), np.flatnonzero(word & ~edge[1:]) + 1


def slices(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and offsets of consecutive texts, about ``SLICE_BYTES`` at a time."""
    text = text.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(text):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j
