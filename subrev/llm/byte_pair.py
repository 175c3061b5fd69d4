"""Byte-level BPE encoding and decoding by batched merge rounds.

The words of a block of texts are looked up in a table of words already
encoded.  New words are encoded together: their symbols lie in one flat
array, every neighbouring pair finds its merge by binary search over the
sorted pair keys, and each round merges the lowest-ranked pair of every word
at once.  Python work is per distinct word, not per symbol.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from subrev.llm.frames import others, text_blocks
from subrev.llm.id_table import IdTable
from subrev.sources.tables import read_table

#: How byte-level BPE splits a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Characters beyond these blocks may be letters or numbers in one Unicode
#: version and not in another; a text that has any is split by the tokenizer.
_STABLE = regex.compile(r"[\x00-\u0557\u2000-\u206F\u20A0-\u20BF]*+")

#: Words remembered per task before the table starts anew.
MAX_WORDS = 400_000

_NO_MERGE = np.int64(1 << 40)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes texts with the vocabulary and merges of a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        characters = byte_characters()
        self._byte_id = np.array([vocab[c] for c in characters], np.int64)
        self._n = max(vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] * self._n + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._ranks = order.astype(np.int64)
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        of_character = {c: b for b, c in enumerate(characters)}
        specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([self._n, *(i + 1 for i in specials.values())])
        self._pieces = [b""] * size
        for token, i in vocab.items():
            if token not in specials:
                self._pieces[i] = bytes(of_character[c] for c in token)
        for token, i in specials.items():
            self._pieces[i] = token.encode()
        self._specials = specials
        self._special = regex.compile("|".join(f"({regex.escape(s)})" for s in sorted(specials, key=len, reverse=True))) if specials else None
        self._splitter = Tokenizer.from_str(definition).pre_tokenizer
        self._words = IdTable(self._encode_words, MAX_WORDS)

    def _split(self, text: str) -> list[str]:
        if _STABLE.fullmatch(text):
            return WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]

    def words(self, text: str) -> list[str]:
        """The words of a text; the string of a special token is one word by itself."""
        if self._special is None or not self._special.search(text):
            return self._split(text)
        parts = (p for p in self._special.split(text) if p)
        return list(chain.from_iterable([p] if p in self._specials else self._split(p) for p in parts))

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of symbol pairs, or a large number where there is no merge."""
        keys = left * self._n + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NO_MERGE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words one after the other, and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._byte_id[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        ranks = np.full(len(symbols), _NO_MERGE)
        if len(symbols):
            ranks[:-1] = np.where(word[1:] == word[:-1], self._lookup(symbols[:-1], symbols[1:]), _NO_MERGE)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
            active = best < _NO_MERGE
            if not active.all():
                done_symbols.append(symbols[~active])
                done_words.append(word[~active])
                symbols, word, ranks, best = symbols[active], word[active], ranks[active], best[active]
                if not len(symbols):
                    break
            hit = ranks == best
            at = np.flatnonzero(hit)
            if (np.diff(at) == 1).any():  # a run such as "aaa": merge its 1st, 3rd, ... pair
                run = np.concatenate(([True], np.diff(at) != 1))
                first = at[np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))]
                at = at[(at - first) % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            stale = np.concatenate((moved, moved[moved > 0] - 1))
            right = np.minimum(stale + 1, len(symbols) - 1)
            ranks[stale] = np.where((word[stale] == word[right]) & (right > stale),
                                    self._lookup(symbols[stale], symbols[right]), _NO_MERGE)
        if not done_words:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order].astype(np.int32), np.bincount(word, minlength=len(words))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = self.merge([b"" if w in self._specials else w.encode() for w in words])
        if special := [i for i, w in enumerate(words) if w in self._specials]:
            ids = np.insert(ids, np.cumsum(sizes)[special], [self._specials[words[i]] for i in special])
            sizes[special] = 1
        return ids, sizes

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts one after the other, and the offsets of each text; NULL is empty."""
        split = [self.words(t) if t else [] for t in texts]
        ids, sizes = self._words.lookup([*chain.from_iterable(split)])
        return ids, np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([0, *map(len, split)])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self._pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: the folder in ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def codec_of(definition: str) -> BytePairCodec:
    """The codec of this Python worker, whose table of words serves all its tasks."""
    return BytePairCodec(definition)


def encode_texts(docs: DataFrame, definition: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` as an array column ``ids``, which replaces one of that name.

    A NULL or empty text has no ids.  Every other column is passed on
    unchanged; rows may repeat and an empty table gives an empty result.
    """
    rest = others(docs, ids)
    out = docs.select(rest).withColumn(ids, F.array().cast("array<int>"))
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for block in text_blocks(batches, text, max_bytes=1 << 20):
            flat, ends = codec.encode(block.column(text).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*block.columns, lists], [*rest, ids])

    return docs.select(rest).mapInArrow(encode, out.schema)


def decode_ids(docs: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids stand for as a column ``text``; NULL ids give an empty text."""
    rest = others(docs, text)
    out = docs.select(rest).withColumn(text, F.lit("").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in batches:
            texts = [codec.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*rest, text])

    return docs.select(rest).mapInArrow(decode, out.schema)


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), definition).drop("text"), definition)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents under the 50k byte-level vocabulary."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"))
