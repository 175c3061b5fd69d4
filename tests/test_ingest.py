"""Export ingestion: CSV splitting, header rules, rejections, staging and duplicates.

The checks parse the same records with Python's csv module, an independent
implementation of RFC 4180.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from subrev.functions.headers import RENAMES, split_csv_record
from subrev.plans.mrr import monthly_mrr
from subrev.sources import load_table, read_table
from subrev.sources.exports import load_csv_files, load_report, rejected_records

HEADER_CASES = [
    ("Created (UTC)", "created_utc"),
    ("  Paid At (UTC) ", "paid_at_utc"),
    ("Amount   Due", "amount_due"),
    ("Start (UTC) Time", "start_utctime"),
    ("Tax (%)", "tax_(%)"),
    ("Plan.Name", "plan.name"),
    ("\ufeffId", "id"),
]


def py_clean(h):
    h = h.lstrip("\ufeff").lower().strip()
    h = re.sub(r"\s*\(utc\)\s*", "_utc", h)
    return re.sub(r"\s+", "_", h)


def py_fields(record):
    return next(csv.reader([record]))


def records_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, record_no long, record string")


def test_split_matches_python_csv(spark, odd_dir):
    recs = read_table(spark, odd_dir, "export_records")
    # Made-up records with quotes, commas, newlines and empty fields.
    extra = records_df(spark, [("x", 1, 'a,"b,c","say ""hi""",,"multi\nline",'),
                               ("x", 2, ''), ("x", 3, '"",,""""')])
    rows = recs.unionByName(extra).select("record", split_csv_record("record").alias("f")).collect()
    for r in rows:
        expected = py_fields(r["record"]) if r["record"] else [""]
        assert list(r["f"]) == expected, r["record"]


def test_load_report_against_python(spark, odd_dir):
    recs = read_table(spark, odd_dir, "export_records")
    files = {}
    for r in recs.collect():
        files.setdefault(r["file_name"], {})[r["record_no"]] = r["record"]
    expected = {}
    for name, rs in files.items():
        base = os.path.basename(name)
        target = next((t for t in RENAMES if base.startswith(f"{t}_")), None)
        header = [RENAMES.get(target, {}).get(py_clean(h), py_clean(h)) for h in py_fields(rs[0])]
        collided = len(set(header)) < len(header)
        data = [py_fields(v) if v else [""] for k, v in rs.items() if k > 0]
        ok = 0 if collided else sum(1 for f in data if len(f) == len(header))
        status = "rejected" if collided or target is None else "loaded"
        expected[name] = (target, status, ok, len(data) - ok)
    got = {r["file_name"]: (r["target_table"], r["status"], r["rows_loaded"], r["rows_rejected"])
           for r in load_report(recs).collect()}
    assert got == expected
    reasons = {r["reason"] for r in rejected_records(recs).collect()}
    assert reasons <= {"header_collision", "too_few_fields", "too_many_fields"}


def test_ingest_writes_tables_and_appends(spark, small_dir, scratch):
    recs = read_table(spark, small_dir, "export_records")
    root = f"{scratch}/ingest"
    from subrev.sources.exports import ingest_export_records
    report = ingest_export_records(recs, mode="append", root=root).collect()
    n = load_table(spark, "invoices", root).count()
    assert n == sum(r["rows_loaded"] for r in report if r["target_table"] == "invoices")
    ingest_export_records(recs, mode="append", root=root)
    assert load_table(spark, "invoices", root).count() == 2 * n
    ingest_export_records(recs, mode="overwrite", root=root)
    assert load_table(spark, "invoices", root).count() == n


def test_csv_files_missing_path_is_reported(spark, scratch):
    path = f"{scratch}/files/customers_one.csv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up export with a byte-order mark, a quoted comma and the NA token.
        fh.write('\ufeffid,Created (UTC),Email\n')
        fh.write('cus_1,2024-01-01 10:00:00,"a,b@x.test"\n')
        fh.write('cus_2,NA,NA\n')
    status = load_csv_files(spark, {"customers": [f"{scratch}/files/none.csv", path]},
                            root=f"{scratch}/csvload").collect()
    assert [(s["status"], s["rows_loaded"], s["filled_values"]) for s in status] == [("missing", 0, 0), ("loaded", 2, 4)]
    table = load_table(spark, "customers", f"{scratch}/csvload")
    assert table.columns == ["customer_id", "created_utc", "email"]
    assert table.where("email IS NULL").count() == 1


def test_csv_files_overwrite_keeps_all_files_and_rejects_collisions(spark, scratch):
    root = f"{scratch}/files-two"
    os.makedirs(root, exist_ok=True)
    for name, text in (("a", "id,Total\n1,1\n"), ("b", 'id,Total,note\n2,2.5," kept "\n'), ("c", "id,ID\n3,3\n")):
        with open(f"{root}/{name}.csv", "w", encoding="utf-8") as fh:
            fh.write(text)
    files = {"invoices": [f"{root}/{n}.csv" for n in "abc"]}
    for mode in ("append", "overwrite"):
        status = load_csv_files(spark, files, mode, f"{root}/out").collect()
        assert sorted(s["status"] for s in status) == ["loaded", "loaded", "rejected"]
        rows = load_table(spark, "invoices", f"{root}/out").orderBy("invoice_id").collect()
        assert [(r["invoice_id"], float(r["total"]), r["note"]) for r in rows] == [("1", 1.0, None), ("2", 2.5, " kept ")]


def test_records_with_long_stray_and_marked_quotes(spark):
    long = "x" * 1_000_000
    records = {f'"{long}",b': [long, "b"], 'a,5" pipe,b': ["a", '5" pipe', "b"], '\ufeff"Id",b': ["Id", "b"],
               '"a ""q"", x",,"l1\nl2"': ['a "q", x', "", "l1\nl2"], '"open,b': ['"open', "b"], '"a"b,c': ["ab", "c"]}
    df = spark.createDataFrame([(r,) for r in records], "record string")
    got = {r[0]: r[1] for r in df.select("record", split_csv_record("record")).collect()}
    assert got == records


def _number(text):
    try:
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except (InvalidOperation, TypeError):
        return None


def _time(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or "") else None
