"""The integrity audit, loan run, registered views and the command line."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.__main__ import main
from ledgerline.operators import loans as lo
from ledgerline.operators import rules as r
from ledgerline.operators.audit import integrity_violations
from ledgerline.operators.views import register_views
from ledgerline.plans import pipelines as jp
from ledgerline.plans.catalog import JOBS
from ledgerline.sources.bank import load_bank
from tests.compare import assert_same_rows, rows_of

AUDIT_KEYS_SQL = f"""
SELECT 'r01_unique_keys', entity, key_value FROM ({r.DUPLICATE_KEYS_SQL})
UNION ALL SELECT 'r03_stale_cheque', 'txns', CAST(tno AS VARCHAR) FROM ({r.STALE_CHEQUES_SQL})
UNION ALL SELECT 'r04a_inactive_account', 'txns', CAST(tno AS VARCHAR) FROM ({r.INACTIVE_ACCOUNT_SQL})
UNION ALL SELECT 'r06_daily_withdrawal_count', 'txns', CAST(tno AS VARCHAR) FROM ({r.EXCESS_WITHDRAWALS_SQL})
UNION ALL SELECT 'r07_monthly_deposit_count', 'txns', CAST(tno AS VARCHAR) FROM ({r.EXCESS_DEPOSITS_SQL})
UNION ALL SELECT 'r08_cheque_details', 'txns', CAST(tno AS VARCHAR) FROM ({r.INCOMPLETE_CHEQUES_SQL})
UNION ALL SELECT DISTINCT 'r09b_orphans', split_part(relation, '.', 1), child_key FROM ({r.ORPHANS_SQL})
UNION ALL SELECT 'r10_negative_amount', 'txns', CAST(tno AS VARCHAR) FROM ({r.NEGATIVE_AMOUNTS_SQL})
UNION ALL SELECT 'r11_txn_type', 'txns', CAST(tno AS VARCHAR) FROM ({r.INVALID_TYPES_SQL})
UNION ALL SELECT 'r13a_uncleared_balance', 'accounts', CAST(acid AS VARCHAR) FROM ({r.UNCLEARED_BELOW_CLEARED_SQL})
UNION ALL SELECT 'r14_savings_minimum', 'accounts', CAST(acid AS VARCHAR) FROM ({r.BELOW_MINIMUM_SQL})
"""


def test_integrity_audit_keys(spark, sf_dir, duck_sf, scratch):
    audit = jp.integrity_audit(spark, sf_dir, out=f"{scratch}/audit")
    assert audit.filter(F.col("detail").isNull()).count() == 0
    assert_same_rows(audit.select("rule", "entity", "record_key"), duck_sf, AUDIT_KEYS_SQL)


def test_integrity_audit_odd_rows(spark, odd_dir, duck_odd, scratch):
    audit = jp.integrity_audit(spark, odd_dir, out=f"{scratch}/audit-odd")
    assert_same_rows(audit.select("rule", "entity", "record_key"), duck_odd, AUDIT_KEYS_SQL)


def test_loan_run_quarantines_and_schedules(spark, sf_dir, duck_sf, scratch):
    out = f"{scratch}/loans"
    book = jp.loan_statement_run(spark, sf_dir, out=out)
    assert_same_rows(book, duck_sf, lo.LOAN_BOOK_SQL)
    schedule = spark.read.parquet(f"{out}/loan_schedule.parquet")
    expected = book.agg(F.sum("n_instalments")).first()[0]
    assert schedule.count() == expected
    quarantined = spark.read.parquet(f"{out}/quarantine.parquet")
    assert quarantined.filter(F.col("reason").isNull()).count() == 0
    text = spark.read.parquet(f"{out}/loan_text.parquet")
    assert text.count() == book.filter("scheduled").count()
    assert text.filter(~F.col("text").contains("To repay in all: ")).count() == 0


def test_loan_hand_case(spark, scratch):
    """The documented example: 200,000 at 12% flat for 3 years (made-up loan for the test)."""
    import datetime as dt
    from decimal import Decimal

    from ledgerline.schema import TABLES

    path = f"{scratch}/loan-bank"
    rows = [(1, Decimal("200000"), 12, 3, dt.datetime(2024, 1, 31, 10, 30)),
            (2, Decimal("1000"), None, 1, dt.datetime(2024, 1, 1)),
            (3, Decimal("1000"), 5, 0, dt.datetime(2024, 1, 1))]
    spark.createDataFrame(rows, TABLES["loans"]).write.parquet(f"{path}/loans.parquet")
    bank = load_bank(spark, path)
    terms = lo.loan_terms(bank).collect()
    assert [(t.loan_id, t.interest, t.total, t.instalment) for t in terms] == [
        (1, Decimal("72000.0000"), Decimal("272000.0000"), Decimal("7555.56"))
    ]
    due = {r.month_no: r.due_ts for r in lo.loan_schedule(bank).collect()}
    assert len(due) == 36
    assert due[1] == dt.datetime(2024, 2, 29, 10, 30) and due[2] == dt.datetime(2024, 3, 31, 10, 30)
    reasons = {r.loan_id: r.reason for r in lo.loan_book(bank).collect()}
    assert reasons == {1: None, 2: "MISSING_RATE", 3: "BAD_TENURE"}


def test_views_are_registered_for_sql(spark, sf_dir):
    names = register_views(load_bank(spark, sf_dir), "2024-01-31 18:00:00")
    for name in names:
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] > 0


def test_command_line_lists_and_runs(spark, sf_dir, scratch, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "recent_deposits" in listed and len(JOBS) > 80
    out = f"{scratch}/cli-result"
    assert main(["run", "recent_deposits", sf_dir, "--save", out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(JOBS["recent_deposits"](spark, sf_dir))


def test_integrity_audit_reads_transactions_few_times(spark, sf_dir):
    """One pass tags rows; numbering takes its running counts and their offsets from one shuffle."""
    plan = integrity_violations(load_bank(spark, sf_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("txns.parquet") <= 3
