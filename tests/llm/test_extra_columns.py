"""Columns that an operator does not know pass through it unchanged, whatever their names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from subrev.llm import byte_pair, decontaminate, jaccard_join, line_spread, rule_quality, shard_packing, unigram_counts

NAMES = ["IDS", "_key", "text_key", "own_key", "drop", "_drop", "_group", "group_key", "chunk", "at", "before", "n", "first", "component_id", "letters"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame([(i, f"line {i % 3}\nshared line", f"site{i}") for i in range(12)], "doc_id long, text string, source string")
    return rows.withColumns({c: F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")) for c in NAMES})


def _score(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    return rule_quality.score_quality(docs, rule_quality.fit_quality(docs.select("doc_id", "text"), labels))


@pytest.mark.parametrize("operator", [
    lambda d: byte_pair.encode_texts(d, byte_pair.tokenizer_definition("byte_bpe_50k.json"), ids="tokens"),
    lambda d: line_spread.drop_shared_lines(d, 3), lambda d: decontaminate.drop_contaminated(d, d.limit(0).selectExpr("doc_id AS item_id", "text")),
    lambda d: jaccard_join.keep_one_of_each(d.withColumn("text", F.concat("text", F.lit(" "), "source"))), _score,
    lambda d: shard_packing.number_slots(shard_packing.pack_groups(d.withColumn("size", F.lit(1)), "text", "size", n_shards=3), "shard", "doc_id"),
    lambda d: unigram_counts.count_tokens(d, [("▁line", -1.0), ("x", -2.0)])])
def test_extra_columns_stay(docs, operator):
    rows = operator(docs).collect()
    assert len(rows) == 12
    assert all(r[c] == f"{c} {r['doc_id']}" for r in rows for c in NAMES)


def test_a_result_column_replaces_one_in_another_case(docs):
    coded = byte_pair.encode_texts(docs, byte_pair.tokenizer_definition("byte_bpe_50k.json"))
    assert "IDS" not in coded.columns and coded.first()["ids"][0] >= 0
