"""Finds benchmark passages in documents with the q-gram lemma.

Texts are reduced to lower-case letters, digits and single spaces.  Every
benchmark item is cut into overlapping segments of two lengths: short ones, so
that every excerpt of 79 bytes or more holds a whole one wherever it starts, and
long ones, which allow for more edits in one place.  A passage of a document that
differs from a segment of ``m`` bytes by at most ``e`` edits shares at least
``m + 1 - q - q * e`` of its q-grams with it, all within ``e`` diagonals.
Shared q-grams are counted in overlapping bands of diagonals, bands that reach
the bound are kept, and a banded alignment verifies them.

The benchmark is scanned against in blocks of a fixed size, so what each task
holds is bounded however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.llm.frames import stored, text_blocks
from subrev.llm.shingles import mix, powers
from subrev.sources.tables import read_table

Q = 12
#: Lengths of the segments in bytes, and how far apart they start.
SEGMENTS = ((160, 80), (64, 16))
#: The longest segment.
SEGMENT_BYTES = 160
#: Edits allowed for each 100 bytes of a segment.
EDIT_PERCENT = 6
#: Diagonals in a band, without its overlap with the next one.
BAND = 32
#: Bytes of benchmark text searched for in one pass over the documents; a worker needs some 15 times as much.
BLOCK_BYTES = 16 << 20
#: Shared q-grams looked at together.
MOST_HITS = 1 << 21
#: The fewest words of an item under ``2 * Q`` letters; less is found in any text.
SHORT_WORDS = 3

_HASH = np.uint64(0xFFFFFFFF00000000)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _letters() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint8)
    kept = (codes >= 97) & (codes <= 122) | (codes >= 48) & (codes <= 57) | (codes >= 128)
    return np.where(kept, codes, 32).astype(np.uint8)


_LETTERS = _letters()


def _lower(text: str) -> bytes:
    """The text in lower case, with every byte in its old place."""
    lower = text.lower().encode()
    if len(lower) != len(text.encode()):  # a few letters change their length
        lower = "".join(x if len((x := c.lower()).encode()) == len(c.encode()) else c for c in text).encode()
    return lower


def plain(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters, digits and single spaces of a text, and their byte places in it."""
    data = _LETTERS[np.frombuffer(_lower(text or ""), np.uint8)]
    space = data == 32
    places = np.flatnonzero(~space | np.concatenate(([False], ~space[:-1]))[:len(data)])
    return data[places], places


def grams(data: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at each place."""
    n = max(0, len(data) - Q + 1)
    if not n:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))  # the 8 bytes from each place on
    return (words[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ mix(words[Q - 8:Q - 8 + n])


def edit_budget(size: np.ndarray | int) -> np.ndarray | int:
    return size * EDIT_PERCENT // 100


class PassageIndex:
    """The q-grams of some benchmark items, each kept once with its place, in about 13 bytes a letter.

    Segments are not stored: a place tells which segments of its item hold it.
    """

    def __init__(self, items: Iterable[tuple[int, str | None]]):
        texts = [(item, plain(text)[0]) for item, text in items]
        long = [(item, data) for item, data in texts if len(data) >= 2 * Q]
        self.items = [item for item, _ in long]
        self._begins = np.cumsum([0, *(len(data) for _, data in long)])
        self._data = np.concatenate([np.zeros(0, np.uint8), *(data for _, data in long)])
        self._index = self._sorted_grams()
        self._bits = max(16, int(len(self._index)).bit_length() + 1)
        self._maybe = np.zeros(1 << self._bits, bool)
        self._maybe[self._index >> np.uint64(64 - self._bits)] = True
        # Per length of segments: how many each item has, and how many are before those.
        sizes = np.diff(self._begins)
        self._last = [np.maximum(0, sizes - size) for size, _ in SEGMENTS]
        counts = [-(-last // step) + 1 for last, (_, step) in zip(self._last, SEGMENTS)]
        self._before = np.cumsum([0, *np.concatenate(counts)]) if long else np.zeros(1, np.int64)
        self._short = ShortItems((item, data) for item, data in texts if len(data) < 2 * Q)

    def _sorted_grams(self) -> np.ndarray:
        """Half a hash of every q-gram and its place, as one number each."""
        parts = [np.zeros(0, np.uint64)]
        for first in range(0, len(self._data), 1 << 20):
            found = grams(self._data[first:first + (1 << 20) + Q - 1]) & _HASH
            place = np.arange(first, first + len(found))
            inside = place + Q <= self._begins[np.searchsorted(self._begins, place, "right")]
            parts.append(found[inside] | place[inside].astype(np.uint64))
        index = np.concatenate(parts)
        index.sort()
        return index

    def segment(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The item, the place and the length of segments."""
        kind, item = np.divmod(np.searchsorted(self._before, number, "right") - 1, max(1, len(self.items)))
        size, step = (np.array(x)[kind] for x in zip(*SEGMENTS))
        last = np.array(self._last)[kind, item]
        begin = np.minimum((number - self._before[kind * len(self.items) + item]) * step, last)
        return item, self._begins[item] + begin, np.minimum(size, np.diff(self._begins)[item])

    def _holders(self, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Which of the ``place``s lie in a segment, and in which one, until all pairs are told."""
        item = np.searchsorted(self._begins, place, "right") - 1
        inside = place - self._begins[item]
        for kind, (size, step) in enumerate(SEGMENTS):
            last, before = self._last[kind][item], self._before[kind * len(self.items) + item]
            end = -(-last // step)  # the last segment ends with its item
            at = np.flatnonzero(inside >= last)
            yield at, (before + end)[at]
            for back in range((size - Q) // step + 1):
                number = inside // step - back
                at = np.flatnonzero((number >= 0) & (number < end) & (inside <= number * step + size - Q))
                yield at, (before + number)[at]

    def _regions(self, keys: np.ndarray, at: np.ndarray, bands: int, first: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Segments and bands of diagonals that share enough q-grams, among the items from ``first`` to ``end``."""
        low, high = (np.searchsorted(self._index, keys | np.uint64(self._begins[i])) for i in (first, end))
        n = high - low
        if n.sum() > MOST_HITS and end - first > 1:
            middle = (first + end) // 2
            yield from self._regions(keys, at, bands, first, middle)
            yield from self._regions(keys, at, bands, middle, end)
            return
        hit = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        place, at = (self._index[hit] & ~_HASH).astype(np.int64), np.repeat(at, n)
        votes = [np.zeros(0, np.int64)]
        for which, number in self._holders(place):
            _, begin, size = self.segment(number)
            inside = place[which] - begin
            band, over = np.divmod(at[which] - inside + SEGMENT_BYTES, BAND)
            both = (over < edit_budget(size)) & (band > 0)
            votes += [(number * bands + band) * SEGMENT_BYTES + inside, ((number * bands + band - 1) * SEGMENT_BYTES + inside)[both]]
        once = np.concatenate(votes)
        once.sort()  # np.unique would hash, which takes many times as long here
        once = once[np.concatenate(([True], once[1:] != once[:-1]))[:len(once)]]
        regions, shared = np.unique(once // SEGMENT_BYTES, return_counts=True)
        number, band = np.divmod(regions, bands)
        size = self.segment(number)[2]
        kept = shared >= np.maximum(1, size + 1 - Q - Q * edit_budget(size))
        yield number[kept], band[kept] * BAND - SEGMENT_BYTES

    def _edits(self, data: np.ndarray, begin: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least edits between each segment and a passage of its band, and where that passage ends."""
        width = BAND + 2 * int(edit_budget(SEGMENT_BYTES)) + 1
        start = first - edit_budget(SEGMENT_BYTES)
        column = np.arange(width)
        costs = np.zeros((len(begin), width), np.int64)
        edits, ends = np.full(len(begin), SEGMENT_BYTES), np.zeros(len(begin), np.int64)
        for i in range(int(sizes.max(initial=0))):
            at = start[:, None] + i + column
            text = np.where((at >= 0) & (at < len(data)), data[np.clip(at, 0, len(data) - 1)], 0)
            letter = self._data[np.minimum(begin + i, len(self._data) - 1)]  # beyond its size a segment is done
            skipped = np.concatenate((costs[:, 1:], np.full((len(costs), 1), SEGMENT_BYTES)), axis=1) + 1
            costs = np.minimum(costs + (text != letter[:, None]), skipped)
            costs = np.minimum.accumulate(costs - column, axis=1) + column
            done = sizes == i + 1
            edits[done], ends[done] = costs[done].min(axis=1), (start + i + 1)[done] + costs[done].argmin(axis=1)
        return edits, ends

    def _passages(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` of every segment found."""
        keys = grams(data) & _HASH
        at = np.flatnonzero(self._maybe[keys >> np.uint64(64 - self._bits)])
        at = at[np.argsort(keys[at])]  # neighbours in the index are looked up together
        bands = len(data) // BAND + 2 + SEGMENT_BYTES // BAND
        for numbers, firsts in self._regions(keys[at], at, bands, 0, len(self.items)):
            for i in range(0, len(numbers), 1 << 15):
                item, begin, size = self.segment(numbers[i:i + (1 << 15)])
                edits, ends = self._edits(data, begin, size, firsts[i:i + (1 << 15)])
                near = edits <= edit_budget(size)
                yield from zip([self.items[j] for j in item[near]], (ends - size)[near].tolist(), ends[near].tolist(), edits[near].tolist())

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """``(text, item, start, end, edits)`` of the passages found, with byte offsets in the whole text."""
        parts = [plain(t) for t in texts]
        gap = np.zeros(SEGMENT_BYTES, np.uint8)
        data = np.concatenate([gap[:0], *(x for part, _ in parts for x in (part, gap))])
        begins = np.cumsum([0, *(len(part) + len(gap) for part, _ in parts)])
        passages: dict[tuple[int, int], tuple[int, int, int]] = {}
        found = self._passages(data) if self.items else ()
        for item, start, end, n in chain(found, self._short.search(data)):
            text = int(np.searchsorted(begins, end - 1, "right")) - 1
            places = parts[text][1]
            low = int(places[max(0, start - begins[text])])
            high = int(places[min(len(places), end - begins[text]) - 1]) + 1
            a, b, m = passages.get((text, item), (low, high, n))
            passages[text, item] = min(a, low), max(b, high), min(m, n)
        return [(text, item, *span) for (text, item), span in passages.items()]


class ShortItems:
    """Benchmark items too short for q-grams, found as exact sequences of whole words."""

    def __init__(self, items: Iterable[tuple[int, np.ndarray]]):
        found: dict[int, dict[int, list[int]]] = {}
        for item, data in items:
            starts, ends = _words(data)
            if len(starts) >= SHORT_WORDS:
                key = _hashes(data, starts[:1], ends[-1:])[0]
                found.setdefault(len(starts), {}).setdefault(int(key), []).append(item)
        self._found = [(n, np.array(sorted(keys), np.uint64), keys) for n, keys in found.items()]

    def search(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(item, start, end, 0)`` of each item found."""
        starts, ends = _words(data) if self._found else (data[:0], data[:0])
        for n, keys, items in self._found:
            first, last = starts[:max(0, len(starts) - n + 1)], ends[n - 1:]
            found = _hashes(data, first, last)
            for i in np.flatnonzero(np.isin(found, keys)).tolist():
                yield from ((item, int(first[i]), int(last[i]), 0) for item in items[int(found[i])])


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a plain text begin and end; zeros part texts."""
    inside = np.concatenate(([False], (data != 32) & (data != 0), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch of a text, the same wherever it stands."""
    up, down = powers(_BASE, len(data) + 1), powers(_BASE_INVERSE, len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * up[:-1])))
    return mix((sums[ends] - sums[starts]) * down[starts])


@lru_cache(maxsize=1)
def index_of(items: tuple[tuple[int, str | None], ...]) -> PassageIndex:
    """The index of this Python worker, which serves all its tasks."""
    return PassageIndex(items)


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark in blocks of a bounded size."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for i in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).select("item_id", "text").distinct()
        yield benchmark.sparkSession.sparkContext.broadcast(tuple(tuple(r) for r in items.collect()))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` for every document that holds a passage of a benchmark item.

    ``start`` and ``end`` are byte offsets of the passages of that item in the
    text, the first to the last, and ``edits`` the fewest differences of one.
    Exact excerpts of 79 letters or more are found wherever they start.
    Items of under 24 letters are found as exact sequences of whole words; of
    these, items of one or two words are too short to tell.  NULL and empty
    texts hold nothing.  Repeated rows give repeated results.
    """
    docs = docs.select("doc_id", "text")

    def scan(shared: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, max_bytes=1 << 20):
                columns = [list(c) for c in zip(*index_of(shared.value).search(block.column("text").to_pylist()))] or [[]] * 5
                ids = block.column("doc_id").take(pa.array(columns[0], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns[1:])],
                                                 ["doc_id", "item_id", "start", "end", "edits"])

        return docs.mapInArrow(search, schema)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, start long, end long, edits long"
    return reduce(DataFrame.union, map(scan, _blocks(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a passage of a benchmark item; all columns stay."""
    def scan(docs: DataFrame, shared: Broadcast) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, max_bytes=1 << 20):
                kept = np.ones(block.num_rows, bool)
                kept[[f[0] for f in index_of(shared.value).search(block.column("text").to_pylist())]] = False
                yield block.filter(pa.array(kept))

        return docs.mapInArrow(clean, docs.schema)

    first, *others = _blocks(benchmark)
    docs = scan(docs, first)
    for shared in others:  # stored in between, so that a task never holds two blocks
        docs = scan(stored(docs, "clean-texts"), shared)
    return docs


def run_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
