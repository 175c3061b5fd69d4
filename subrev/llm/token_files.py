"""Token-id files with bit-plane shuffled, compressed blocks.

A segment holds the ids of some whole documents.  Its ids are cut into blocks
of a fixed size; a block is transposed into bit planes or byte planes, every
plane is compressed with zstandard, and an index at the front gives the place
of each plane, so one block can be read without the others.

Layout of a segment, little-endian: magic ``TIDS``, then as uint32 the ids in
a block, the planes of a block, the number of documents and the number of ids;
the number of ids of each document (uint32); the end of each compressed plane
(uint64, counted from the end of the index); the planes.

Segments are the ``segment`` column of a Parquet folder, so Spark's commit
protocol decides which files count and any store that Spark can write to will do.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from subrev.llm.byte_pair import byte_characters, tokenizer_definition
from subrev.llm.frames import text_blocks
from subrev.llm.id_table import IdTable, gather
from subrev.session import checkpoint_root
from subrev.sources.tables import read_table

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20

_HEAD = struct.Struct("<4s4I")
_MAGIC = b"TIDS"

#: Distinct runs of characters remembered per task before the table starts anew.
MAX_RUNS = 700_000

_OTHER = re.compile(r"[^\x21-\x40\x5b-\x7e\xdf-\xf6\xf8-\xff]")
_OTHER_CASED = re.compile(r"[^\x00-\xff\u2010-\u2027]")
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
_SHOWN = {b: c for b, c in enumerate(byte_characters()) if chr(b) != c}


def to_planes(ids: np.ndarray, planes: int) -> list[bytes]:
    """The bit planes (32) or byte planes (4) of uint32 ids; the lowest comes first."""
    rows = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if planes == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1, bitorder="little")
        return [row.tobytes() for row in rows]
    return [column.tobytes() for column in rows.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids whose planes these are."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, bitorder="little")[:, :n].T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def write_segment(ids: np.ndarray, sizes: np.ndarray, planes: int = 4, block_ids: int = BLOCK_IDS) -> bytes:
    """A segment of documents with ``sizes`` ids each."""
    pack = zstandard.ZstdCompressor(level=3).compress
    packed = [pack(p) for i in range(0, len(ids), block_ids) for p in to_planes(ids[i:i + block_ids], planes)]
    ends = np.cumsum([len(p) for p in packed], dtype="<u8")
    return b"".join([_HEAD.pack(_MAGIC, block_ids, planes, len(sizes), len(ids)), sizes.astype("<u4").tobytes(),
                     ends.tobytes(), *packed])


class Segment:
    """Reads a segment; only the blocks asked for are decompressed."""

    def __init__(self, data: bytes):
        magic, self.block_ids, self.planes, docs, self.n_ids = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token-id segment")
        self._data = memoryview(data)
        self.sizes = np.frombuffer(data, "<u4", docs, _HEAD.size)
        index = _HEAD.size + 4 * docs
        self.n_blocks = -(-self.n_ids // self.block_ids)
        ends = np.frombuffer(data, "<u8", self.n_blocks * self.planes, index).astype(np.int64)
        self._ends = np.concatenate(([0], ends)) + index + 8 * len(ends)

    def block(self, i: int) -> np.ndarray:
        """The ids of block ``i``."""
        unpack, at = zstandard.ZstdDecompressor().decompress, self._ends[i * self.planes:(i + 1) * self.planes + 1].tolist()
        return from_planes([unpack(self._data[a:b]) for a, b in zip(at[:-1], at[1:])],
                           min(self.block_ids, self.n_ids - i * self.block_ids))

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of each document."""
        ids = np.concatenate([np.zeros(0, "<u4"), *map(self.block, range(self.n_blocks))])
        ends = np.concatenate(([0], np.cumsum(self.sizes, dtype=np.int64))).tolist()
        return (ids[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids one after the other, and their lengths."""
    return np.fromiter(chain.from_iterable(lists), np.int32), np.fromiter(map(len, lists), np.int64, len(lists))


class SpacedEncoder:
    """Encodes texts with a lower-casing tokenizer for which no token spans white space.

    A text is the sequence of its runs of other characters, and each distinct
    run is encoded once.  Lower-case Latin runs need no normalising, so their
    words go straight to the library's BPE model; all others take its whole path.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._specials = tuple(t.content for t in self._tokenizer.get_added_tokens_decoder().values())
        self._runs = IdTable(self._encode_runs, MAX_RUNS)
        self._words = IdTable(self._encode_words, MAX_RUNS)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        model = self._model.tokenize
        shown = (w if w.isascii() else w.encode().decode("latin-1").translate(_SHOWN) for w in words)
        found = [[] if w == "\n" else [t.id for t in model(w)] for w in shown]
        return _flat(found)

    def _encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = "\n".join(runs)
        specials = [s for s in self._specials if s in text]
        lower = [r if _OTHER_CASED.search(r) else r.lower() for r in runs]
        whole = np.array([m is not None for m in map(_OTHER.search, lower)], bool)
        if specials:
            whole |= np.array([any(s in r for s in specials) for r in runs], bool)
        words = _WORDS.findall("\n".join(compress(lower, ~whole)))
        ids, sizes = self._words.lookup(words)
        run = np.cumsum(np.fromiter(map("\n".__eq__, words), bool, len(words)))
        sizes = np.bincount(run, sizes, int((~whole).sum())).astype(np.int64)
        others = _flat([self._tokenizer.encode(r, add_special_tokens=False).ids for r in compress(runs, whole)])
        order = np.argsort(np.argsort(whole, kind="stable"))
        return gather(np.concatenate((ids, others[0])), np.concatenate((sizes, others[1])), order)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts one after the other, each closed by ``end_id``, and their numbers."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        runs = split.flatten().dictionary_encode()
        ids, sizes = gather(*self._runs.lookup(runs.dictionary.to_pylist()), runs.indices.to_numpy())
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(pc.list_value_length(split))))]
        return np.insert(ids, ends[1:], end_id).astype(np.uint32), np.diff(ends) + 1


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> SpacedEncoder:
    """The encoder of this Python worker, whose table of runs serves all its tasks."""
    return SpacedEncoder(definition)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, planes: int = 4) -> None:
    """Encode ``doc_id, text`` and write the ids to a new folder in ascending order of ``doc_id``.

    A NULL or empty text consists of ``end_id`` alone.  Rows without a
    ``doc_id`` come first; rows that share one are ordered by their text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = encoder_of(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, ids, sizes, held = [], [], [], 0
        for block in chain(text_blocks(batches), [None]):
            if block is not None:
                flat, counts = encoder.encode(block.column("text"), end_id)
                doc_ids += block.column("doc_id").to_pylist()
                ids.append(flat)
                sizes.append(counts)
                held += len(flat)
            if held >= SEGMENT_IDS or block is None and held:
                data = write_segment(np.concatenate(ids), np.concatenate(sizes), planes)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "in_part": pa.array([before], pa.int64()),
                    "n_ids": pa.array([held], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "segment": pa.array([data], pa.binary())})
                before += held
                doc_ids, ids, sizes, held = [], [], [], 0

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text")))
    (ordered.mapInArrow(segments, "part int, in_part long, n_ids long, doc_ids array<long>, segment binary")
     .write.option("compression", "none").parquet(path))


def _read_segments(spark: SparkSession, path: str, column: str, kind: str, describe: Callable[[Segment], pa.Array]) -> DataFrame:
    """``doc_id, start, n_tokens`` of every document in the folder's files, and ``column`` as ``describe`` gives it."""
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in ("doc_ids", "segment", "in_part", "part_start")}
                segment = Segment(row["segment"].as_py())
                sizes = segment.sizes.astype(np.int64)
                start = row["part_start"].as_py() + row["in_part"].as_py() + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, pa.array(start), pa.array(sizes), describe(segment)],
                                                 ["doc_id", "start", "n_tokens", column])

    return files.join(F.broadcast(before), "part").mapInArrow(read, f"doc_id long, start long, n_tokens long, {column} {kind}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the folder's files.

    ``start`` counts the ids of all documents before it: those of the parts
    before, a sum over one row per written part, and those before in its part.
    """
    return _read_segments(spark, path, "ids", "array<long>", lambda segment: pa.array(
        [x.astype(np.int64) for x in segment.documents()], pa.list_(pa.int64())))


def check_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: as ``read_token_files``, with a checksum of the ids (uint32, little-endian)."""
    return _read_segments(spark, path, "ids_crc32", "long", lambda segment: pa.array(
        [zlib.crc32(x) for x in segment.documents()], pa.int64()))


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and list them, with checksums, from those files."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_definition("word_bpe_49k.json"), 1)
    return check_token_files(spark, path)
