"""Token counts of a unigram vocabulary without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word.  Dynamic
programming over the word's positions carries the best score and the number
of pieces on the best path.  A text is split before every space, as a
unigram tokenizer with word marks does, so a word is scored once per task.

Ties follow the ``tokenizers`` library: of two paths with equal scores, the
one whose last piece starts earlier wins.  A character without a piece of its
own costs ten more than the worst piece and counts one token per UTF-8 byte.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from subrev.llm.frames import text_blocks
from subrev.sources.tables import read_table

MARK = "▁"
UNKNOWN_PENALTY = 10.0

#: Words remembered per task before the table starts anew.
MAX_WORDS = 1_000_000


def zipf_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece file with log-probabilities by Zipf's law on their rank.

    Control and byte pieces, which no text should match, share the lowest score.
    """
    model = SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    special = [model.is_control(i) or model.is_byte(i) or model.is_unknown(i) for i in range(n)]
    total = sum(1 / (i + 1) for i in range(n))
    return [(model.id_to_piece(i), -math.log((n if special[i] else i + 1) * total)) for i in range(n)]


class UnigramCounter:
    """Counts the tokens of texts under a vocabulary of ``(piece, score)``."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece and piece not in self._pieces:
                self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._words: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Number of tokens of one word, its mark included."""
        n = len(word)
        scores, counts = [0.0] + [-math.inf] * n, [0] * (n + 1)
        at = 0  # the scores up to here are final
        for last, (length, score) in self._pieces.iter(word):
            end = last + 1
            while at < end - 1:
                at += 1
                self._close(word, at, scores, counts)
            score += scores[end - length]
            if score > scores[end]:
                scores[end], counts[end] = score, counts[end - length] + 1
        while at < n:
            at += 1
            self._close(word, at, scores, counts)
        return counts[n]

    def _close(self, word: str, end: int, scores: list[float], counts: list[int]) -> None:
        """Let the character before ``end`` stand alone if the vocabulary lacks it."""
        character = word[end - 1]
        if character not in self._pieces and (score := scores[end - 1] + self._unknown) > scores[end]:
            scores[end], counts[end] = score, counts[end - 1] + len(character.encode())

    def count(self, text: str | None) -> int:
        """Number of tokens of a text; 0 for NULL or an empty one."""
        if not text:
            return 0
        if MARK in text:
            text = text.replace(MARK, " ")
        words, table = text.removeprefix(" ").split(" "), self._words
        try:
            return sum(map(table.__getitem__, words))
        except KeyError:
            if len(table) > MAX_WORDS:
                table.clear()
            for w in set(words).difference(table):
                table[w] = self.word(MARK + w)
            return sum(map(table.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text",
                 count: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in place of the text.

    A NULL or empty text has 0 tokens.  A column named like ``count`` is
    replaced, the others are passed on; rows may repeat.
    """
    rest = [c for c in docs.columns if c not in (text, count)]
    out = docs.select(rest).withColumn(count, F.lit(0).cast("long"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(shared.value)
        for block in text_blocks(batches, text):
            counts = pa.array(map(counter.count, block.column(text).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in rest), counts], [*rest, count])

    return docs.select(*rest, text).mapInArrow(counted, out.schema)


def run_unigram_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens per document under the 32k pieces, for budgeting a training mix."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), zipf_vocabulary(model_file))
