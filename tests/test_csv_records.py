"""CSV files read in blocks that cut through quoted fields."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from subrev.sources import exports, load_table, save_table
from subrev.sources.csv_records import csv_records, ends_inside
from subrev.sources.exports import load_csv_files


@pytest.fixture()
def small_blocks(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "997", "spark.sql.files.openCostInBytes": "0"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def _rows(seed: int, n: int) -> list[list[str]]:
    """Fields made up for the test, with quotes, commas and line breaks; some are longer than several blocks."""
    rng = random.Random(seed)
    field = lambda: "".join(rng.choices(['"', ",", "\n", "\r\n", "a", "é", " "], k=rng.choice([0, 1, 3, 8, 40])))
    return [[str(i), field(), field() * (200 if rng.random() < 0.03 else 1), "end"] for i in range(n)]


def _text(rows: list[list[str]]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows([["id", "email", "name", "country"], *rows])
    return out.getvalue()


def test_records_equal_those_of_a_csv_parser(spark, scratch, small_blocks):
    folder = f"{scratch}/csv files"
    os.makedirs(folder)
    want = {}
    for seed in range(3):
        want[seed] = _rows(seed, 300)
        with open(f"{folder}/{seed}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(_text(want[seed]))
    records = csv_records(spark, [folder])
    assert spark.read.text(folder).rdd.getNumPartitions() > 50
    rows = [(r["file"], r["is_first"], *next(csv.reader(io.StringIO(r["record"], newline="")))) for r in records.collect()]
    for seed in range(3):
        mine = [r[1:] for r in rows if r[0].endswith(f"/{seed}.csv")]
        assert [r for r in mine if r[0]] == [(True, "id", "email", "name", "country")]
        assert sorted(list(r[1:]) for r in mine if not r[0]) == sorted(want[seed])


def test_a_large_file_loads_in_many_tasks_with_all_values(spark, scratch, small_blocks):
    rows = _rows(9, 400)
    path = f"{scratch}/one file.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(_text(rows))
    report = load_csv_files(spark, {"customers": [path, f"{scratch}/none.csv"]}, root=f"{scratch}/csv-tables").collect()
    filled = sum(f not in ("", "NA") for r in rows for f in r)
    assert sorted(r[2:] for r in report) == [("loaded", 400, filled), ("missing", 0, 0)]
    table = load_table(spark, "customers", f"{scratch}/csv-tables").select("customer_id", "email", "name", "country")
    assert sorted(map(tuple, table.collect())) == sorted(tuple(f or None for f in r) for r in rows)


def test_files_are_read_again_only_for_records_that_cross_blocks(spark, scratch, small_blocks):
    # Made-up files: records of one line, one long field that fills several blocks, and a quote that is never closed.
    texts = {"short": 'id,email\n1,"a"\n2,c\n', "long": f'id,email\n1,"{"a" * 990 + chr(10)}b"\n2,c\n', "open": 'id,email\n1,c\n2,"a\nb\n'}
    for name, text in texts.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(text)
    found = {name: csv_records(spark, [f"{scratch}/{name}.csv"]) for name in texts}
    scans = {name: df._jdf.queryExecution().optimizedPlan().collectLeaves().length() for name, df in found.items()}
    assert scans == {"short": 1, "long": 2, "open": 2}
    assert {name: sorted(r["record"] for r in df.where("NOT is_first").collect()) for name, df in found.items()} == {
        "short": ['1,"a"', "2,c"], "long": [f'1,"{"a" * 990}\nb"', "2,c"], "open": ["1,c", '2,"a\nb']}


def test_the_report_counts_the_rows_that_were_stored(spark, scratch, monkeypatch):
    path = f"{scratch}/changing.csv"

    def write(text: str) -> None:
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)

    def save(*args):
        stored = save_table(*args)
        write("id,email\n1,a\n")  # the next export arrives while this one is loaded
        return stored

    write('id,email\n1,"a\nb"\n2,\n3,c\n')
    monkeypatch.setattr(exports, "save_table", save)
    report = load_csv_files(spark, {"customers": [path]}, root=f"{scratch}/changing").collect()
    assert [tuple(r)[2:] for r in report] == [("loaded", 3, 5)]


@pytest.mark.parametrize("line, outside, inside", [
    ("a,b", False, True), ('a,"b', True, False), ('a,"b"', False, False), ('"a,""b', True, False), ('5" pipe,b', False, False),
    ('b",c', False, False), ('b","c', True, True), ('b"",c', False, True), ('"a" x,"b', True, True), ('""', False, True), ('"', True, False)])
def test_state_after_a_line(line, outside, inside):
    assert (ends_inside(line, False), ends_inside(line, True)) == (outside, inside)
