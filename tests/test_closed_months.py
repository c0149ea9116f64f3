"""Stored monthly sums stand for the ledger in statements, also after later runs."""

from __future__ import annotations

import pytest

from ledgerline.operators import statements as st
from ledgerline.operators.changes import with_high_value
from ledgerline.plans import pipelines as jp
from ledgerline.sources.bank import load_bank
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def closed(spark, odd_dir, scratch):
    return jp.close_months(spark, odd_dir, out=f"{scratch}/closed")


def test_statements_of_a_past_month(spark, sf_dir, duck_sf, scratch):
    out = f"{scratch}/past-month"
    assert assert_same_rows(jp.closed_month_statements(spark, sf_dir, out=out), duck_sf, st.CLOSED_MONTH_SQL) > 0
    lines = st.statement_lines(with_high_value(load_bank(spark, out)), "2023-08-20")
    assert rows_of(lines) == rows_of(st.statement_lines(load_bank(spark, sf_dir), "2023-08-20"))


def test_sums_follow_posting_and_amendments(spark, closed, scratch):
    jp.daily_ledger_posting(spark, closed, out=f"{scratch}/closed-posted")
    jp.amendment_run(spark, f"{scratch}/closed-posted", out=f"{scratch}/closed-amended")
    bank, plain = (with_high_value(load_bank(spark, f"{scratch}/closed-amended")) for _ in range(2))
    plain.has = lambda name: name != "month_nets"  # takes the sums from all later transactions
    for as_of in ("2023-08-20", "2024-01-31", "2024-02-10"):
        for report in (st.statement_summary, st.statement_lines):
            assert rows_of(report(bank, as_of)) == rows_of(report(plain, as_of))


def test_only_the_month_itself_is_read(spark, closed):
    bank = with_high_value(load_bank(spark, closed))
    read = {r[0] for r in bank.txns.select("txn_month").distinct().collect()}
    plan = st.statement_lines(bank, "2023-08-20")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "txnamt" in line]
    assert len(read) > 1 and scans
    assert all("txn_month" in s and "2023-07-01" in s.split("PartitionFilters")[1] for s in scans)
