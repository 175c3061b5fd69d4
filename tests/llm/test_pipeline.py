"""The corpus pipeline from raw documents to token ids, on rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from subrev.llm import byte_pair

WORDS = [f"{a}{b}{c}" for a in ("ba", "do", "ki", "lu", "me") for b in ("na", "ri", "so") for c in ("", "t", "ld", "m")]


def _text(seed: int, n: int = 90) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choices(WORDS, k=10)).capitalize() + "." for _ in range(n // 10))


def test_every_stage_takes_effect(spark, scratch):
    folder = f"{scratch}/pipeline"
    item = _text(9_000, 40).replace("\n", " ")
    texts = {i: _text(i) for i in range(120)}
    texts |= {i: f"{texts[i]}\nSubscribe to our letter now." for i in range(40)}  # a line on many sites
    texts |= {200: texts[3], 201: texts[50].replace("Ba", "Do", 1), 202: f"{_text(5000)}\n{item}\n{_text(5001)}"}
    texts |= {i: "#$%& " * 40 + str(i) for i in range(300, 360)}
    rows = [(i, t, "en", f"site{i % 30}", len(t)) for i, t in texts.items()] + [(400, None, None, None, None), (401, "", "en", "site1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300)) for i in texts], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    result = {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert not set(result) & {200, 201, 202, *range(300, 360)} and set(range(120)) <= set(result)
    codec = byte_pair.BytePairCodec(byte_pair.tokenizer_definition("byte_bpe_50k.json"))
    for i in (0, 39, 40, 119):
        assert codec.decode(codec.encode([_text(i)])[0]) == _text(i)
        assert result[i] == codec.encode([_text(i)])[0].tolist()
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
