"""SentencePiece encoding and decoding through a table of distinct marked words.

A sentencepiece model marks every space, and most vocabularies have no piece in
which such a mark follows another character.  Then no piece reaches from one
marked word into the next, so the words of a text can be segmented one by one:
each distinct word once, after which its ids are joined back at all its places.
Runs of spaces belong to the word behind them.

A model for which this does not hold, or that rewrites its input, segments whole texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from subrev.llm.frames import others, text_blocks
from subrev.llm.id_table import IdTable
from subrev.sources.tables import read_table

MARK = "▁"
_WORDS = re.compile(" +[^ ]*")
_CROSSING = re.compile(f"[^{MARK}]{MARK}")

#: Words remembered per task before the table starts anew.
MAX_WORDS = 400_000


def has_separate_words(model: SentencePieceProcessor) -> bool:
    """True if no piece reaches over a mark and the model only marks spaces, so that words are independent."""
    if any(_CROSSING.search(model.id_to_piece(i)) for i in range(model.get_piece_size())):
        return False
    probe = "  " + "".join(map(chr, chain(range(0xD800), range(0xE000, 0x10000)))) + "  "
    return model.normalize(probe) == MARK + probe.replace(" ", MARK)


class PieceCodec:
    """Encodes and decodes texts with a serialized sentencepiece model."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._words = IdTable(self._segment, MAX_WORDS) if has_separate_words(self._model) else None
        # A last mark with nothing behind it can't be segmented alone, as the library adds the first mark of a text.
        self._lone = self._model.encode("a ")[len(self._model.encode("a")):] if self._words else []

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._model.encode([w[1:] for w in words], num_threads=1)
        found = [ids or self._lone for ids in found]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts one after the other, each between its begin and end id, and the offsets of each text."""
        if self._words:
            split = [_WORDS.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
            ids, sizes = self._words.lookup([*chain.from_iterable(split)])
            ends = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([0, *map(len, split)])]
        else:
            found = self._model.encode([t or "" for t in texts], num_threads=1)
            ids, ends = np.fromiter(chain.from_iterable(found), np.int32), np.cumsum([0, *map(len, found)])
        edges = np.repeat(ends, 2)[1:-1]  # begin and end of each text
        marks = np.tile([self._model.bos_id(), self._model.eos_id()], len(texts))
        return np.insert(ids, edges, marks).astype(np.int32), ends + 2 * np.arange(len(ends))

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The texts that sequences of ids stand for."""
        return self._model.decode([x.tolist() for x in ids], num_threads=1) if ids else []


def read_model(name: str, folder: str | None = None) -> bytes:
    """A sentencepiece model file in ``folder`` (default: the folder in ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of this Python worker, whose table of words serves all its tasks."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the ids of ``text``, begin and end id included, as a column ``ids``, which replaces one of that name.

    A NULL or empty text has the begin and end id alone.  Every other column is
    passed on unchanged; rows may repeat and an empty table gives an empty result.
    """
    source = F.col(text)
    rest = others(docs, ids)
    out = docs.select(rest).withColumn(ids, F.array().cast("array<int>"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for block in text_blocks(batches, len(rest), max_bytes=1 << 20):
            flat, ends = codec.encode(block.column(len(rest)).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], lists], [*rest, ids])

    return docs.select(*rest, source).mapInArrow(encode, out.schema)


def decode_pieces(docs: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that ``ids`` stand for as a column ``text``, which replaces one of that name.

    NULL ids and empty lists give an empty text.
    """
    rest = others(docs, text)
    out = docs.select(rest).withColumn(text, F.lit("").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in batches:
            texts = codec.decode([x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32) for x in batch.column(ids)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*rest, text])

    return docs.select(rest).mapInArrow(decode, out.schema)


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document the number of its ids and digests of them (uint32, little-endian) and of the text decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    digest = lambda data: hashlib.sha256(data).hexdigest()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for block in text_blocks(batches, max_bytes=1 << 20):
            flat, ends = codec.encode(block.column("text").to_pylist())
            ids = np.split(flat.astype("<u4"), ends[1:-1])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(ends)), pa.array(map(digest, ids), pa.string()),
                 pa.array([digest(t.encode()) for t in codec.decode(ids)], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents under the 32k sentencepiece vocabulary."""
    return piece_digests(read_table(spark, data_dir, "documents"), read_model("piece_bpe_32k.model"))
