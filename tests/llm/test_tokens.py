"""Tokenizer operators against the tokenizers library, with odd texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from subrev.llm import byte_pair, token_files, unigram_counts

TEXTS = ["", None, " ", "a<|endoftext|>b  ", "aaaaaaa aaaa", "It's 12 o'clock!!\n\n x", "é ÉΣ İ 日本語\x1cq", "x" * 30_000, "<|EndOfText|> \xa0Ab\x85c\x1f", "twice", "twice"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_byte_pair_ids_and_round_trip(docs):
    definition = byte_pair.tokenizer_definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    coded = byte_pair.decode_ids(byte_pair.encode_texts(docs, definition), definition)
    rows = {r["doc_id"]: r for r in coded.collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i]["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["decoded"] == (text or "")
    assert byte_pair.encode_texts(docs.limit(0), definition).count() == 0


def test_unigram_counts(docs):
    vocabulary = unigram_counts.zipf_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram(vocabulary, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    got = {r["doc_id"]: r["n_tokens"] for r in unigram_counts.count_tokens(docs, vocabulary).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_token_files_give_back_all_ids(spark, docs, scratch):
    definition = byte_pair.tokenizer_definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    token_files.write_token_files(docs, f"{scratch}/token-files", definition, 1)
    rows, start = token_files.read_token_files(spark, f"{scratch}/token-files").orderBy("doc_id").collect(), 0
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        start += len(ids)
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.check_token_files(spark, f"{scratch}/token-files").collect()}
    assert sums == {r["doc_id"]: zlib.crc32(np.array(r["ids"], "<u4")) for r in rows}


@pytest.mark.parametrize("planes", [4, 32])
@pytest.mark.parametrize("n", [0, 1, 7, 200])
def test_planes_and_single_blocks(planes, n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, np.uint32)
    segment = token_files.Segment(token_files.write_segment(ids, np.array([0, n]), planes, block_ids=64))
    assert zlib.crc32(np.concatenate([*segment.documents()])) == zlib.crc32(ids)
    if n > 64:
        assert (segment.block(1) == ids[64:128]).all()
