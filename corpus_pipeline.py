"""Prepares a text corpus for training: five stages from raw documents to token ids.

Every stage is a function of ``(spark, docs, data_dir)``; its result is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subrev.llm import byte_pair, decontaminate, jaccard_join, line_spread, rule_quality
from subrev.llm.frames import stored
from subrev.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = rule_quality.fit_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return rule_quality.score_quality(docs, score).where("score >= 0.5").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return line_spread.drop_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return byte_pair.encode_texts(docs, byte_pair.tokenizer_definition("byte_bpe_50k.json")).drop("text")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
