"""Reports that explain or correct MRR, compared with DuckDB SQL on regular and odd rows."""

from __future__ import annotations

import pytest

from compare import check_against_sql
from conftest import duckdb_tables
from subrev.plans import corrections

REPORTS = ["refund_adjusted_mrr", "mrr_trend_drivers", "subscription_survival", "possible_double_charges",
           "invoice_feed_reconciliation"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    rows = check_against_sql(getattr(corrections, f"run_{name}")(spark, data_dir), duckdb_tables(data_dir),
                             getattr(corrections, f"{name.upper()}_SQL"))
    assert rows


def test_survival_counts_running_subscriptions_only_as_long_as_observed(spark):
    table = spark.sql("""SELECT id AS subscription_id, 'Pro ' AS plan, timestamp(a) AS started_at, timestamp(z) AS canceled_at
        FROM VALUES (1, '2024-01-31', '2024-02-01'), (2, '2024-01-05', NULL), (3, '2024-03-01', NULL), (4, '2024-01-01', '2024-03-09') t(id, a, z)""")
    rows = [tuple(r) for r in corrections.subscription_survival(table).collect()]
    assert rows == [("pro", 0, 4, 0, 1.0), ("pro", 1, 3, 1, pytest.approx(2 / 3)), ("pro", 2, 2, 1, pytest.approx(1 / 3))]
