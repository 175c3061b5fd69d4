"""Records of CSV files whose quoted fields may hold line breaks, read by many tasks a file.

Spark cuts a text file into blocks of whole lines, but a line may start inside a
quoted field, so a block alone does not tell where its records begin.  Two passes
settle it.  The first learns for each block how it ends, if it starts inside quotes
and if it does not; following the blocks of a file then tells how each one starts.
The second joins the lines of a block to records.  Only the pieces of records that
cross from one block into the next are brought together in a shuffle; the files are
read a third time for them, and only if there are any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Whole fields and their commas.  A quote that does not open a field is ordinary text.
_FIELDS = r'(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+)?,)*+'
_OPENS = re.compile(_FIELDS + r'"(?:[^"]|"")*+$')
_CLOSES = re.compile(r'(?:[^"]|"")*+"[^,]*+,?')


def ends_inside(line: str, inside: bool) -> bool:
    """True if a quoted field is open after ``line``, given whether one is open before it."""
    if not inside:
        return _OPENS.match(line) is not None
    rest = _CLOSES.match(line)
    return rest is None or rest[0].endswith(",") and _OPENS.match(line, rest.end()) is not None


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """The lines of each batch, by file and block."""
    for batch in batches:
        names = batch.column("file").dictionary_encode()
        codes, blocks = names.indices.to_numpy(), batch.column("block").to_numpy()
        cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(blocks) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if a < b:
                yield (names.dictionary[codes[a]].as_py(), int(blocks[a])), batch.column("line").slice(a, b - a)


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: whether it ends inside quotes if it starts outside, and if it starts inside."""
    ends: dict[tuple[str, int], tuple[bool, bool]] = {}
    for key, lines in _runs(batches):
        outside, inside = ends.get(key, (False, True))
        for line in lines.filter(pc.match_substring(lines, '"')).to_pylist():
            outside, inside = ends_inside(line, outside), ends_inside(line, inside)
        ends[key] = outside, inside
    columns = [*zip(*((*key, *end) for key, end in ends.items()))] or [[]] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.bool_(), pa.bool_()))],
                                     ["file", "block", "outside", "inside"])


def _crossed_blocks(lines: DataFrame) -> dict[tuple[str, int], bool]:
    """The blocks that start or end inside a quoted field, and whether they start so; at most one for each block of the files."""
    quoted = lines.withColumn("line", F.when(F.contains("line", F.lit('"')), F.col("line")))  # no other line changes the state
    ends = quoted.mapInArrow(_block_ends, "file string, block long, outside boolean, inside boolean")
    follow = lambda state, b: F.when(state["now"], b["inside"]).otherwise(b["outside"])
    # The state before each block is the state after those before it in the file.
    blocks = ends.groupBy("file").agg(F.array_sort(F.collect_list(F.struct("block", "outside", "inside"))).alias("blocks"))
    none = F.struct(F.lit(False).alias("now"), F.array().cast("array<struct<block: bigint, starts: boolean>>").alias("crossed"))
    walked = F.aggregate("blocks", none, lambda s, b: F.struct(
        follow(s, b).alias("now"),
        F.when(s["now"] | follow(s, b), F.array_append(s["crossed"], F.struct(b["block"].alias("block"), s["now"].alias("starts"))))
        .otherwise(s["crossed"]).alias("crossed")))
    return {(r["file"], r["block"]): r["starts"] for r in blocks.select("file", F.inline(walked["crossed"])).collect()}


def _records_of(lines: pa.Array, inside: bool) -> tuple[np.ndarray, bool]:
    """Where records begin among some lines, and whether a quoted field is open after them."""
    starts = np.ones(len(lines), bool)
    at = 0
    for i in np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)).tolist():
        starts[at:i + 1] = not inside
        inside, at = ends_inside(lines[i].as_py(), inside), i + 1
    starts[at:] = not inside
    return np.flatnonzero(starts), inside


def csv_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file, is_first, record``: every record of CSV files or folders, as text with its quotes.

    ``is_first`` marks the first record of each file, its header if it has one.
    Quoted fields double their quotes.  Lines end in a newline, with or without a
    carriage return before it; blank ones outside quotes are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("block"), F.col("value").alias("line"))
    crossed = _crossed_blocks(lines)
    shared = spark.sparkContext.broadcast({block for block, starts in crossed.items() if starts})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, inside, held, crosses = None, False, [], False

        def out(records: list[str] | pa.Array, part: str, first: int = -1) -> pa.RecordBatch:
            n = len(records)
            return pa.RecordBatch.from_arrays(
                [pa.array([key[0]] * n, pa.string()), pa.array([key[1]] * n, pa.int64()), pa.array(np.arange(n) == first),
                 pa.array([part] * n, pa.string()), pa.array(records, pa.string())], ["file", "block", "is_first", "part", "record"])

        def close() -> Iterator[pa.RecordBatch]:
            """The last record of a block, which the next block may go on with."""
            if held:
                part = ("middle" if inside else "end") if crosses else ("start" if inside else "whole")
                yield out(["\n".join(held)], part, 0 if fresh else -1)

        fresh = False  # the held record is the first of its file
        for now, lines in _runs(batches):
            if now != key:
                yield from close()
                key, inside, held = now, now in shared.value, []
                crosses, fresh = inside, key[1] == 0
            starts, inside_after = _records_of(lines, inside)
            texts = lines.to_pylist()
            bounds = [*starts.tolist(), len(texts)]
            held += texts[:bounds[0]]
            if len(starts):
                if held:
                    yield out(["\n".join(held)], "end" if crosses else "whole", 0 if fresh else -1)
                    crosses = fresh = False
                done = ["\n".join(texts[a:b]) if b > a + 1 else texts[a] for a, b in zip(bounds[:-2], bounds[1:-1])]
                if done:
                    yield out(done, "whole", 0 if fresh else -1)
                    fresh = False
                held = texts[bounds[-2]:]
            inside = inside_after
        if key:
            yield from close()

    found = "file string, block long, is_first boolean, part string, record string"
    records = lines.mapInArrow(join, found).where("part = 'whole'").select("file", "is_first", "record")
    if crossed:  # only these blocks hold pieces of records, so no others are split into records again
        files, blocks = ([*set(x)] for x in zip(*crossed))
        pieces = lines.where(F.col("file").isin(files) & F.col("block").isin(blocks)).mapInArrow(join, found).where("part != 'whole'")
        number = F.sum((F.col("part") == "start").cast("long")).over(Window.partitionBy("file").orderBy("block", F.col("part") == "start"))
        joined = (pieces.withColumn("number", number).groupBy("file", "number")
                  .agg(F.max("is_first").alias("is_first"), F.array_sort(F.collect_list(F.struct("block", "record"))).alias("pieces"))
                  .select("file", "is_first", F.array_join("pieces.record", "\n").alias("record")))
        records = records.union(joined)
    return records.withColumn("record", F.regexp_replace("record", "\r$", "")).where("record != ''")
