"""Vectorised word shingles of many texts at once.

Words are the runs of bytes other than space and the controls 0x09 to 0x0D,
with A-Z lower-cased.  Every word gets a 64-bit hash from one prefix sum over
the bytes of a whole block of texts, and a shingle's hash combines the hashes
of its words, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text is hashed by itself.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256, dtype=np.uint64)
    upper = (codes >= 65) & (codes <= 90)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    return mix(np.where(upper, codes + np.uint64(32), codes) + np.uint64(1)), space


_VALUES, _SPACE = _byte_tables()


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 to the 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class ShingleHasher:
    """Hashes the ``k``-word shingles of texts; keeps its power tables between blocks."""

    def __init__(self, k: int):
        self.k = k
        self._up = powers(_BASE, BLOCK_BYTES)
        self._down = powers(_BASE_INVERSE, BLOCK_BYTES)
        self._weights = mix(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)

    def _words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word of a block, and the number of words before each text's end."""
        if len(data) > len(self._up):
            self._up, self._down = powers(_BASE, len(data)), powers(_BASE_INVERSE, len(data))
        inside = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before = np.concatenate(([False], inside[:-1]))
        after = np.concatenate((inside[1:], [False]))
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * self._up[:len(data)])))
        return mix((sums[ends] - sums[starts]) * self._down[starts]), np.searchsorted(starts, bounds)

    def _block(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        if not len(data):
            yield from (np.zeros(0, np.uint64) for _ in bounds[1:])
            return
        words, at = self._words(data, bounds)
        n = max(0, len(words) - self.k + 1)
        runs = np.zeros(n, np.uint64)
        for j in range(self.k):
            runs += words[j:j + n] * self._weights[j]
        runs = mix(runs)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= self.k:
                yield np.unique(runs[a:b - self.k + 1])
            elif b > a:
                yield mix((words[a:b] * self._weights[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The sorted distinct shingle hashes of each text.

        A text of fewer than ``k`` words has its whole word sequence as its one
        shingle; a null text or one without words has none.
        """
        texts = texts.cast(pa.large_string())
        if texts.null_count:
            texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
            bounds = offsets[first:last + 1]
            yield from self._block(data[bounds[0]:bounds[-1]], bounds - bounds[0])
            first = last
