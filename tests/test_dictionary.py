"""Column descriptions: metadata round trip and the profiled dictionary."""

from __future__ import annotations

from compare import assert_same_rows
from conftest import duckdb_tables
from subrev.plans import dictionary as dc
from subrev.sources import load_table, read_table, save_table


def test_comments_survive_a_write(spark, small_dir, scratch):
    inv = dc.describe_columns(read_table(spark, small_dir, "invoices"),
                              dc.COLUMN_DESCRIPTIONS["invoices"])
    root = f"{scratch}/described"
    save_table(inv, "invoices_described", "overwrite", root, register=False)
    back = load_table(spark, "invoices_described", root)
    for f in back.schema.fields:
        assert f.metadata.get("comment") == dc.COLUMN_DESCRIPTIONS["invoices"][f.name]


def test_dictionary_counts_match_brute_force(spark, odd_dir):
    out = dc.run_column_descriptions(spark, odd_dir).collect()
    for table in ("invoices", "customers"):
        df = read_table(spark, odd_dir, table)
        rows = {r.column_name: r for r in out if r.table_name == table}
        assert set(rows) == set(df.columns)
        total = df.count()
        for name in df.columns:
            r = rows[name]
            assert r.table_rows == total
            assert r.non_null_rows == df.where(df[name].isNotNull()).count()
            exact = df.select(name).dropna().distinct().count()
            assert abs(r.approx_distinct - exact) <= max(2, 0.1 * exact)
            assert r.description == dc.COLUMN_DESCRIPTIONS[table][name]


def test_stored_tables_keep_rows_and_descriptions_over_reruns(spark, odd_dir):
    for _ in range(2):
        rows = dc.run_billing_data_dictionary(spark, odd_dir).collect()
    want = duckdb_tables(odd_dir).execute(dc.DICTIONARY_NULL_ROWS_SQL).fetchall()
    assert_same_rows([(r.table_name, r.column_name, r.null_rows) for r in rows], want)
    for name in dc.COLUMN_DESCRIPTIONS:
        source = read_table(spark, odd_dir, name)
        listed = [r for r in rows if r.table_name == name]
        assert [(r.position, r.column_name, r.data_type) for r in listed] == [(i + 1, *t) for i, t in enumerate(source.dtypes)]
        assert all(r.description for r in listed)
        # A session that knows nothing of the job finds the rows and the descriptions in the files.
        stored = load_table(spark.newSession(), name, f"{dc.source_root(spark, odd_dir)}/described")
        assert [f.metadata["comment"] for f in stored.schema] == [r.description for r in listed]
        assert sorted(map(str, stored.collect())) == sorted(map(str, source.collect()))
