"""Shows how far the vocabularies of a language's sources lie apart, and by which terms.

Every source has a share ``p`` of each term, smoothed by one occurrence, and the
divergence of ``p`` from another share ``q`` is ``(p - q) ** 2 / q`` summed over
all terms of the language, in exact whole-number arithmetic.

The counts form a sparse matrix of sources and terms.  Where neither source has a
term, the value is the same for all terms; where one of them has it, it depends on
that one's count alone.  Both parts are priced from counts of counts.  What is left
are terms that both sources have.  They are found in a quadtree over the matrix
(a K-squared tree): it is walked from the root in pairs of quadrants with the same
terms, and a pair ends as soon as one of the two quadrants is all zero.

The matrix is cut by terms into blocks of about equal size, a task for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subrev.llm.frames import durable, sorted_groups, text_blocks
from subrev.sources.tables import read_table

#: Shares are counted in units of one part in this many.
UNITS = 1_000_000_000
#: Nonzero counts in a block of the matrix, about.
BLOCK_CELLS = 100_000
#: Pairs of quadrants walked at a time.
MOST_PAIRS = 1 << 20

#: ASCII letters in lower case and all bytes of other characters; anything else parts terms.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def block_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of some texts, and per text and term: the text, the term's place in them, its count."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[bounds[0]:bounds[-1]].tobytes().translate(_LETTERS)
    lower = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(data))
    split = pc.ascii_split_whitespace(lower)
    coded = split.flatten().dictionary_encode()
    terms = coded.dictionary
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    keys, counts = np.unique(text * max(1, len(terms)) + coded.indices.to_numpy(), return_counts=True)
    text, term = np.divmod(keys, max(1, len(terms)))
    real = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)[term]
    return terms, text[real], term[real], counts[real]


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of each term of a source; repeated rows count each time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=8 << 20):
            terms, text, term, n = block_terms(block.column("text"))
            lang, source = (block.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            keys = group[text] * max(1, len(terms)) + term
            order = np.argsort(keys, kind="stable")
            keys, starts, docs = np.unique(keys[order], return_index=True, return_counts=True)
            group, term = np.divmod(keys, max(1, len(terms)))
            lang_code, source_code = np.divmod(group, max(1, len(source.dictionary)))
            n = np.add.reduceat(n[order], starts) if len(starts) else n
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(lang_code)), source.dictionary.take(pa.array(source_code)),
                 terms.take(pa.array(term)).cast(pa.string()), pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"])

    return (docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


class QuadTree:
    """The nonzero quadrants of a sparse matrix, level by level from the whole matrix to single cells."""

    def __init__(self, row: np.ndarray, column: np.ndarray):
        self.depth = int(max(row.max(initial=0), column.max(initial=0))).bit_length()
        code = np.zeros(len(row), np.int64)
        for bit in range(self.depth):
            code |= (row >> bit & 1) << (2 * bit + 1) | (column >> bit & 1) << (2 * bit)
        self.cells = np.argsort(code)
        nodes = code[self.cells]
        #: Per level, the quadrants (upper left, upper right, lower left, lower right) of each node; -1 is all zero.
        self.quadrants: list[np.ndarray] = []
        for _ in range(self.depth):
            parents, parent = np.unique(nodes >> 2, return_inverse=True)
            below = np.full((len(parents), 4), -1)
            below[parent, nodes & 3] = np.arange(len(nodes))
            self.quadrants.insert(0, below)
            nodes = parents

    def common_cells(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of nonzero cells in one column, the upper one first, in parts of a bounded size."""
        start = np.zeros(min(1, len(self.cells)), np.int64)
        waiting = [(0, start, start)]
        while waiting:
            level, a, b = waiting.pop()
            if level == self.depth:
                yield self.cells[a[a != b]], self.cells[b[a != b]]
            elif len(a) > MOST_PAIRS:
                half = len(a) // 2
                waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            else:
                below = self.quadrants[level]
                pairs = [(below[a, 2 * i + side], below[b, 2 * j + side]) for side in (0, 1) for i in (0, 1) for j in (0, 1)]
                a, b = (np.concatenate(x) for x in zip(*pairs))
                both = (a >= 0) & (b >= a)  # within one column, a later node lies below
                waiting.append((level + 1, a[both], b[both]))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def common_values(cells: pa.Table) -> pa.RecordBatch:
    """What common terms add to each pair of sources, beyond the values priced for terms of one of them."""
    codes = []
    for name in ("source", "term"):  # frequent ones first, so that zeros lie together
        code = cells[name].combine_chunks().dictionary_encode()
        place = np.argsort(np.argsort(-np.bincount(code.indices.to_numpy()), kind="stable"))
        codes.append((place[code.indices.to_numpy()], code.dictionary.take(pa.array(np.argsort(place)))))
    (row, sources), (column, _) = codes
    p, none = cells["p"].to_numpy(), cells["none"].to_numpy()
    total = np.zeros((len(sources), len(sources)), np.int64)
    for a, b in QuadTree(row, column).common_cells():
        for x, y in ((a, b), (b, a)):
            more = distance(p[x], p[y]) - distance(p[x], none[y]) - distance(none[x], p[y]) + distance(none[x], none[y])
            np.add.at(total, (row[x], row[y]), more)
    source, item = np.nonzero(total)
    return pa.RecordBatch.from_arrays(
        [pa.array([cells["lang"][0].as_py()] * len(source), pa.string()), sources.take(pa.array(source)),
         sources.take(pa.array(item)), pa.array(total[source, item])], ["lang", "source", "item", "value"])


def _share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term with ``n`` occurrences among ``total`` of all ``terms``, in units."""
    return F.expr(f"1 + (CAST({UNITS} AS DECIMAL(10, 0)) * ({n} + 1)) DIV greatest({total} + {terms}, 1)")


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV {q})"


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, min_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language in ``docs`` (``text, lang, source``).

    Part ``pair`` lists every other source of the language by how far this
    source's term shares lie from it.  Part ``term`` lists the terms this source
    has more often than its language as a whole, the ``most_terms`` strongest.

    Terms are runs of ASCII letters, in lower case, and of other characters
    beyond ASCII; those in fewer than ``min_docs`` documents of the language are
    left out.  NULL texts, languages and sources count as ''.  A source without
    terms still has its pairs.  Ties are ordered by the item's bytes, repeated
    rows count each time, and an empty table gives an empty result.

    The result grows with the square of the number of sources, so the table of
    sources is small; Spark broadcasts it only below its own limit.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    in_lang = Window.partitionBy("lang", "term")
    counts = durable(term_counts(docs).withColumn("lang_n", F.sum("n").over(in_lang))
                     .withColumn("lang_docs", F.sum("docs").over(in_lang)).where(F.col("lang_docs") >= min_docs))
    of_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = (counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n"))
               .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total")))
    sources = durable(docs.select("lang", "source").distinct().join(of_lang, "lang", "left").join(of_source, ["lang", "source"], "left")
                      .na.fill(0).withColumn("none", _share("0", "total", "terms")))
    cells = durable(counts.join(sources, ["lang", "source"])
                    .select("lang", "source", "term", "none", _share("n", "total", "terms").alias("p"),
                            _share("lang_n", "lang_total", "terms").alias("q")))

    blocks = cells.count() // BLOCK_CELLS + 1

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(common_values, sorted_groups(batches, ["lang", "block"]))

    dealt = cells.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term", "p", "none")
    both = (dealt.repartition("lang", "block").sortWithinPartitions("lang", "block")
            .mapInArrow(common, "lang string, source string, item string, value long"))
    # Terms with the same share of a source are priced together.
    shares = cells.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("n"))
    other = sources.select("lang", F.col("source").alias("item"), F.col("none").alias("q"))
    pairs = lambda rows: rows.join(other, "lang").where("source != item")
    neither = pairs(sources).selectExpr("lang", "source", "item", f"terms * {_distance('none', 'q')} AS value")
    only_first = pairs(shares).selectExpr("lang", "source", "item", f"n * ({_distance('p', 'q')} - {_distance('none', 'q')}) AS value")
    only_second = pairs(shares).selectExpr("lang", "item AS source", "source AS item",
                                           f"n * ({_distance('q', 'p')} - {_distance('q', 'none')}) AS value")
    between = (neither.union(only_first).union(only_second).union(both)
               .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    terms = cells.where("p > q").selectExpr("lang", "source", "term AS item", f"{_distance('p', 'q')} AS value")
    return _ranked(between, "pair").union(_ranked(terms, "term").where(F.col("rank") <= most_terms))


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of each language in all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
