"""SentencePiece coding against the sentencepiece library, with odd texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from subrev.llm import sentence_pieces

MODEL = sentence_pieces.read_model("piece_bpe_32k.model")
TEXTS = [None, "", " ", "  ", "a ", "a  b ", "▁", "a▁ b\n\n c", "x" * 30_000, " " * 500, "\x00é日本😀", "<s> </s><0x0A>", "twice", "twice"]


def test_ids_and_texts_equal_the_library(spark):
    rng = random.Random(4)  # strings made up for the test
    texts = TEXTS + ["".join(rng.choices("ab  ▁\n\té日😀　\xa0the", k=rng.randint(0, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, IDS string, decoded string")
    library = SentencePieceProcessor(model_proto=MODEL)
    rows = {r["doc_id"]: r for r in sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, MODEL), MODEL).collect()}
    digests = {r["doc_id"]: r for r in sentence_pieces.piece_digests(docs, MODEL).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert rows[i]["ids"] == ids
        assert rows[i]["decoded"] == library.decode(ids)
        assert tuple(digests[i]) == (i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                     hashlib.sha256(library.decode(ids).encode()).hexdigest())
    assert sentence_pieces.encode_pieces(docs.limit(0), MODEL).count() == 0
    assert sentence_pieces.piece_digests(docs.limit(0), MODEL).count() == 0


def test_models_with_crossing_pieces_segment_whole_texts(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "has_separate_words", lambda model: False)
    flat, ends = sentence_pieces.PieceCodec(MODEL).encode(TEXTS)
    whole = np.split(flat, ends[1:-1])
    monkeypatch.undo()
    flat, ends = sentence_pieces.PieceCodec(MODEL).encode(TEXTS)
    assert all(np.array_equal(a, b) for a, b in zip(whole, np.split(flat, ends[1:-1])))
