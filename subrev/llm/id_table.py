"""A table of strings already encoded, so that each distinct one is encoded once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import count, islice

import numpy as np

Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def gather(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the entries ``codes`` one after the other, and their numbers; ``sizes`` cuts ``ids`` into entries."""
    counts = sizes[codes]
    ends = np.cumsum(counts)
    begins = (np.cumsum(sizes) - sizes)[codes]
    return ids[np.arange(counts.sum()) + np.repeat(begins - ends + counts, counts)], counts


class IdTable:
    """Ids of strings; ``encode`` gives those of new strings, and the table starts anew beyond ``most`` strings."""

    def __init__(self, encode: Encode, most: int):
        self._encode, self._most = encode, most
        self._reset()

    def _reset(self) -> None:
        self._codes: defaultdict[str, int] = defaultdict(count().__next__)
        self._ids, self._sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def lookup(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the strings one after the other, and their numbers."""
        if len(self._codes) > self._most:
            self._reset()
        table, known = self._codes, len(self._codes)
        codes = np.fromiter(map(table.__getitem__, strings), np.int64, len(strings))
        if len(table) > known:
            ids, sizes = self._encode([*islice(reversed(table), len(table) - known)][::-1])
            self._ids = np.concatenate((self._ids, ids.astype(np.int32)))
            self._sizes = np.concatenate((self._sizes, sizes))
        return gather(self._ids, self._sizes, codes)
