"""Runs that start from a bank which earlier runs wrote: charges, statements and summaries stay right."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import activity as ac
from ledgerline.operators import statements as st
from ledgerline.operators.changes import with_high_value
from ledgerline.plans import changes as jc
from ledgerline.plans import pipelines as jp
from ledgerline.plans import reports as jrep
from ledgerline.sources.bank import load_bank
from tests.compare import rows_of

AS_OF = "2024-01-31 18:00:00"


@pytest.fixture(scope="module")
def settled(spark, odd_dir, scratch):
    """Charges of the four runs and the folder of the runs."""
    out = f"{scratch}/settled"
    return jp.penalty_settlement_run(spark, odd_dir, out=out).collect(), out


def test_charging_and_amending_leave_other_transactions_where_they_are(spark, settled):
    _, out = settled
    charged, last = load_bank(spark, f"{out}/first"), load_bank(spark, f"{out}/last")
    assert all(not folder.startswith(f"{out}/first/txns") for folder, _ in charged.parts("txns"))
    assert all(not folder.startswith(f"{out}/last/txns") for folder, _ in last.parts("txns"))


def test_statements_agree_before_and_after_high_values_are_set_apart(spark, sf_dir, scratch):
    out = f"{scratch}/set-apart"
    jc.write_snapshot(spark, sf_dir, out=out)
    load_bank(spark, sf_dir).txn_amendments.write.parquet(f"{out}/txn_amendments.parquet")
    for job in (jrep.statement_summary, jrep.statement_lines, jrep.monthly_balances):
        assert rows_of(job(spark, out)) == rows_of(job(spark, sf_dir))
    assert rows_of(jp.statement_reissue_run(spark, out)) == rows_of(jp.statement_reissue_run(spark, sf_dir))


def test_corrections_equal_comparing_all_statements(spark, odd_dir, scratch):
    path, out = odd_dir, f"{scratch}/reissued"
    corrections = {r.acid: tuple(r)[1:] for r in jp.statement_reissue_run(spark, path, out=out).collect()}
    banks = [with_high_value(load_bank(spark, p)) for p in (path, f"{out}/amended")]
    old, new = ({r.acid: r for r in st.statement_summary(b, AS_OF).collect()} for b in banks)
    lines = [{(r.acid, r.line_no): r for r in st.statement_lines(b, AS_OF).collect()} for b in banks]
    assert lines[0].keys() == lines[1].keys()
    amended, wrong = {}, set()
    for key, line in lines[0].items():
        amended[key[0]] = amended.get(key[0], 0) + (line.txnamt != lines[1][key].txnamt)
        if (line.txnamt, line.running_balance) != (lines[1][key].txnamt, lines[1][key].running_balance):
            wrong.add(key[0])
    for acid, row in old.items():
        if (row.opening_balance, row.closing_balance) != (new[acid].opening_balance, new[acid].closing_balance):
            wrong.add(acid)
    assert wrong and corrections == {
        a: (old[a].opening_balance, new[a].opening_balance, old[a].closing_balance, new[a].closing_balance, amended.get(a, 0))
        for a in wrong
    }
    written = spark.read.parquet(f"{out}/statement_summary.parquet")
    assert {r.acid for r in written.select("acid").collect()} == wrong


def test_refreshed_activity_equals_a_fresh_summary(spark, odd_dir, scratch):
    path, out = odd_dir, f"{scratch}/activity"
    current = jp.activity_summary_refresh(spark, path, out=out)
    fresh = ac.activity(with_high_value(load_bank(spark, f"{out}/amended")))
    assert rows_of(current.drop("changed")) == rows_of(fresh)
    before = rows_of(ac.activity(load_bank(spark, path)))
    assert rows_of(current.filter(~F.col("changed")).drop("changed")) == rows_of(fresh) & before
