"""Staging tables against DuckDB, reload idempotence and identity clusters."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import duckdb_tables
from compare import check_against_sql
from subrev.plans import staging as st
from subrev.sources import read_table, save_table
from subrev.sources.tables import CUSTOMERS_SCHEMA

CASES = {
    "latest_invoice_versions": (st.run_latest_invoice_versions, st.LATEST_INVOICE_VERSIONS_SQL, False),
    "invoices_eur_staging": (st.run_invoices_eur_staging, st.INVOICES_EUR_STAGING_SQL, False),
    "idempotent_invoice_reload": (st.run_idempotent_invoice_reload, st.IDEMPOTENT_INVOICE_RELOAD_SQL, False),
    "latest_customer_dimension": (st.run_latest_customer_dimension, st.LATEST_CUSTOMER_DIMENSION_SQL, False),
    "customer_history_scd2": (st.run_customer_history_scd2, st.CUSTOMER_HISTORY_SCD2_SQL, True),
    "customers_sharing_email": (st.run_customers_sharing_email, st.CUSTOMERS_SHARING_EMAIL_SQL, True),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_staging_matches_sql(spark, request, name, folder):
    job, sql, ordered = CASES[name]
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), duckdb_tables(data_dir), sql, tol=1e-9, ordered=ordered)


def test_reload_twice_keeps_one_copy(spark, odd_dir, scratch):
    inv = read_table(spark, odd_dir, "invoices")
    root = f"{scratch}/reload-once"
    first = st.reload_invoices(inv, root=root).count()
    again = st.reload_invoices(inv.unionAll(inv), root=root).count()
    assert first == again == inv.distinct().count()


def test_reload_shuffles_the_incoming_rows_once(spark, scratch, monkeypatch):
    root, plans = f"{scratch}/reload-plan", []

    def save(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save_table(df, *args)

    day = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    schema = "invoice_id string, total decimal(18,2), exported_at timestamp"
    monkeypatch.setattr(st, "save_table", save)
    first = [("a", None, day[0]), ("a", None, day[0]), (None, None, None), ("b", None, day[1])]
    second = [("a", None, day[0]), (None, None, None), ("b", None, day[2]), ("b", None, day[2]), (None, None, day[1])]
    for rows in (first, second, second):
        table = st.reload_invoices(spark.createDataFrame(rows, schema), root=root)
    assert table.count() == 5 and {r[0::2] for r in table.collect()} == {
        (i, e and e.replace(tzinfo=None)) for i, _, e in {*first, *second}}
    assert [("Join" in p, p.count("Exchange hashpartitioning")) for p in plans] == [(False, 1)] * 3


def test_history_merge_adds_only_new_versions(spark, small_dir, scratch):
    customers = read_table(spark, small_dir, "customers")
    root = f"{scratch}/history"
    once = st.merge_customer_history(customers, root=root).collect()
    twice = st.merge_customer_history(customers, root=root).collect()
    assert sorted(once) == sorted(twice)


def _customer(cid, email):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return (cid, t, email, "n", "DE", "smb", "web", t)


def test_identity_clusters_follow_chains(spark):
    # Made-up customers: c1-c2 share an email, c2-c3 share another through a second
    # version of c2, c4 stands alone, c5 has no email.
    rows = [_customer("c1", "a@x.test"), _customer("c2", " A@X.test"), _customer("c2", "b@x.test"),
            _customer("c3", "B@x.TEST "), _customer("c4", "d@x.test"), _customer("c5", None)]
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in st.customer_identity_clusters(spark.createDataFrame(rows, CUSTOMERS_SCHEMA)).collect()}
    assert got == {"c1": ("c1", 3), "c2": ("c1", 3), "c3": ("c1", 3), "c4": ("c4", 1), "c5": ("c5", 1)}


def test_identity_clusters_match_brute_force(spark, odd_dir):
    customers = read_table(spark, odd_dir, "customers")
    rows = customers.select("customer_id", "email").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_email = {}
    for r in rows:
        find(r["customer_id"])
        if r["email"] is not None:
            by_email.setdefault(r["email"].strip().lower(), []).append(r["customer_id"])
    for ids in by_email.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for cid in parent:
        members.setdefault(find(cid), set()).add(cid)
    expected = {cid: (min(members[find(cid)]), len(members[find(cid)])) for cid in parent}
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in st.customer_identity_clusters(customers).collect()}
    assert got == expected


def test_identity_clusters_long_chain_and_round_limit(spark):
    # Made-up chain: customer k shares an email with k + 1, so labels need many
    # rounds to travel from one end to the other.
    n = 12
    rows = []
    for k in range(n):
        rows.append(_customer(f"k{k:02d}", f"e{k}@x.test"))
        if k + 1 < n:
            rows.append(_customer(f"k{k + 1:02d}", f"e{k}@x.test"))
    customers = spark.createDataFrame(rows, CUSTOMERS_SCHEMA)
    got = {(r["cluster_id"], r["cluster_size"]) for r in st.customer_identity_clusters(customers).collect()}
    assert got == {("k00", n)}
    with pytest.raises(RuntimeError):
        st.customer_identity_clusters(customers, max_rounds=2).collect()


def test_identity_clusters_long_chain_needs_few_rounds(spark):
    # Made-up chain of 64 customers linked pairwise by shared emails: plain
    # neighbour-to-neighbour propagation would need 63 rounds, pointer jumping
    # settles in about log2(64) + 2.
    n = 64
    rows = []
    for k in range(n):
        rows.append(_customer(f"c{k:03d}", f"m{k}@x.test"))
        if k + 1 < n:
            rows.append(_customer(f"c{k + 1:03d}", f"m{k}@x.test"))
    customers = spark.createDataFrame(rows, CUSTOMERS_SCHEMA)
    got = {(r["cluster_id"], r["cluster_size"])
           for r in st.customer_identity_clusters(customers, max_rounds=10).collect()}
    assert got == {("c000", n)}


def test_history_numbers_a_hot_customer_like_a_window(spark):
    # Made-up customers: "hot" has 3000 versions, one without updated_at and
    # one exported twice; 200 others have one to three; two rows have no id.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def row(cid, updated):
        return (cid, t0, f"{cid}@x.test", "n", "DE", "smb", "web", updated)

    hot = [t0 + dt.timedelta(minutes=i) for i in range(3000)]
    rows = [row("hot", u) for u in hot] + [row("hot", None), row("hot", hot[5])]
    others = {f"c{k:03d}": [t0 + dt.timedelta(days=j) for j in range(k % 3 + 1)] for k in range(200)}
    rows += [row(cid, u) for cid, us in others.items() for u in us]
    rows += [row(None, t0), row(None, t0 + dt.timedelta(days=1))]

    def naive(u):
        return u.replace(tzinfo=None) if u else None

    expected = {}
    for cid, us in [("hot", [None] + hot), *others.items(), (None, [t0, t0 + dt.timedelta(days=1)])]:
        for n, u in enumerate(us):
            nxt = us[n + 1] if n + 1 < len(us) else None
            expected[(cid, naive(u))] = (n + 1, naive(nxt), nxt is None)
    got = {(r["customer_id"], r["valid_from"]): (r["version_no"], r["valid_to"], r["is_current"])
           for r in st.customer_history(spark.createDataFrame(rows, CUSTOMERS_SCHEMA)).collect()}
    assert got == expected
