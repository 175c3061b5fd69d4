"""A text-quality classifier made of a few weighted rules.

A small forest of shallow trees is grown on statistics of labelled texts.
Each path of a tree is a rule, a conjunction of thresholds.  Logistic
regression with an L1 penalty keeps the useful rules, and the score is one
Spark column expression over the statistics, so scoring needs no model object.
"""

from __future__ import annotations

from functools import reduce
from math import log
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.llm.frames import durable
from subrev.sources.tables import read_table

Rule = tuple[tuple[str, bool, float], ...]

#: Labelled rows the classifier is fitted on, at most; chosen by a hash of the id.
TRAINING_ROWS = 20_000


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; a NULL text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1)).cast("double")
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n_words = F.greatest(F.size(words), F.lit(1)).cast("double")
    lines = F.split(text, "\n")
    kept = lambda characters: F.length(F.regexp_replace(text, characters, "")) / length
    return {
        "characters": F.log1p(F.length(text).cast("double")),
        "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / F.sqrt(n_words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines).cast("double"),
        "letters": kept(r"[^\p{L}]+"),
        "digits": kept(r"[^0-9]+"),
        "capitals": kept(r"[^\p{Lu}]+"),
        "punctuation": kept(r"[^.,;:!?]+"),
        "symbols": kept(r"[\p{L}\p{N}\s.,;:!?'\"()-]+"),
        "line_length": F.log1p(F.length(text) / F.size(lines)),
    }


def tree_rules(tree, names: list[str]) -> list[Rule]:
    """Every path from the root of a fitted tree to another node, as thresholds ``(name, above, value)``."""
    found: list[Rule] = []

    def walk(node, path: Rule) -> None:
        if path:
            found.append(tuple(sorted(path)))
        if node.subtreeDepth():
            name, value = names[node.split().featureIndex()], node.split().threshold()
            walk(node.leftChild(), (*path, (name, False, value)))
            walk(node.rightChild(), (*path, (name, True, value)))

    walk(tree._call_java("rootNode"), ())
    return found


def rule_column(rule: Rule) -> Column:
    """1.0 where all thresholds of a rule hold, else 0.0."""
    return reduce(and_, (F.col(n) > v if above else F.col(n) <= v for n, above, v in rule)).cast("double")


def fit_rules(rows: DataFrame, names: list[str], label: str, trees: int = 20, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> tuple[float, dict[Rule, float]]:
    """Intercept and rule weights for ``rows``, a small table of statistics and a 0/1 label.

    With one class only, no rule is made and the intercept alone gives the
    score: 0.5 without rows, else close to the class.
    """
    classes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if len(classes) < 2:
        return (0.0 if not classes else 5.0 if classes.get(1) else -5.0), {}
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol=label, numTrees=trees, maxDepth=depth, seed=seed).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree, names)})
    if not rules:  # the statistics tell nothing about the classes
        return log(classes.get(1, 1) / classes.get(0, 1)), {}
    columns = [rule_column(rule).alias(f"rule_{i}") for i, rule in enumerate(rules)]
    matrix = VectorAssembler(inputCols=[f"rule_{i}" for i in range(len(rules))], outputCol="features").transform(
        rows.select(label, *columns)).select(label, "features")
    lasso = LogisticRegression(labelCol=label, elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    model = lasso.fit(durable(matrix))
    return float(model.intercept), {r: float(w) for r, w in zip(rules, model.coefficients) if w}


def score_column(intercept: float, weights: dict[Rule, float]) -> Column:
    """The probability of label 1 as an expression over the statistics."""
    total = reduce(add, (rule_column(rule) * w for rule, w in weights.items()), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the third of ids whose labels the classifier never sees; a NULL id counts as empty text."""
    key = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """The quality score as an expression over ``text_statistics``, learnt from ``labels.quality``."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").where(~held_out())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    statistics = text_statistics(F.col("text"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("quality").alias("label"), *(c.alias(n) for n, c in statistics.items()))
    return score_column(*fit_rules(durable(rows).coalesce(8), list(statistics), "label"))


def score_quality(docs: DataFrame, score: Column) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1; every text has one, NULL and empty ones included."""
    docs = docs.drop("score")
    statistics = F.struct(*(c.alias(n) for n, c in text_statistics(F.col("text")).items()))
    scored = docs.select(F.struct(*docs.columns).alias("_doc"), statistics.alias("_s")).select("_doc", "_s.*")
    return scored.select("_doc.*", score.alias("score"))


def run_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision of all documents, and whether their labels were held out."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs.select("doc_id", "text"), score).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
