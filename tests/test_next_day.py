"""Banks written by posting, amendments and penalties are complete: the next job starts from them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerline.operators.base import ledger
from ledgerline.operators.changes import with_txn_month
from ledgerline.plans import ledger as jl
from ledgerline.plans import pipelines as jp
from ledgerline.plans import questions as jq
from ledgerline.schema import TABLES, TXN_COLUMNS
from ledgerline.sources.bank import load_bank
from ledgerline.sources.snapshot import write_table
from tests.compare import rows_of


def _posted(bank):
    return bank.txns.select(*TXN_COLUMNS).unionByName(bank.high_value_txns)


def test_two_days_keep_every_transaction_once(spark, sf_dir, scratch):
    out = f"{scratch}/two-days"
    result = jp.month_end_catch_up(spark, sf_dir, out=out)
    old, new = load_bank(spark, sf_dir), load_bank(spark, f"{out}/day")
    for name in TABLES:
        new.table(name)
    runs = [spark.read.parquet(f"{out}/{run}/postings.parquet") for run in ("late", "day")]
    accepted = runs[0].unionByName(runs[1]).filter("verdict = 'ACCEPTED'")
    assert rows_of(_posted(new)) == rows_of(ledger(old).unionByName(accepted.select(*TXN_COLUMNS)))

    signed = F.when(F.upper(F.rtrim("txntype")) == "CW", -F.col("txnamt")).otherwise(F.col("txnamt"))
    moved = accepted.groupBy("acid").agg(F.sum(signed - F.col("penalty")).alias("moved"), F.count("*").alias("n"))
    stored = old.accounts.select("acid", F.col("cbal").alias("before")).distinct()
    check = result.join(stored, "acid").join(moved, "acid", "left")
    wrong = check.filter(F.col("cbal") != F.col("before") + F.coalesce("moved", F.lit(0)))
    assert wrong.count() == 0
    assert check.filter(F.col("late_posted") + F.col("day_posted") != F.coalesce("n", F.lit(0))).count() == 0
    assert result.agg(F.sum("late_posted"), F.sum("day_posted")).first() > (0, 0)
    assert jq.recent_deposits(spark, f"{out}/day", as_of="2024-02-01 18:00:00").count() > 0


def test_a_batch_sent_again_changes_nothing(spark, odd_dir, scratch):
    first, second = f"{scratch}/sent", f"{scratch}/sent-again"
    posted = jp.daily_ledger_posting(spark, odd_dir, out=first)
    accepted = posted.filter("verdict = 'ACCEPTED'").select(*TXN_COLUMNS)
    again = jp.daily_ledger_posting(spark, first, out=second, batch=accepted)
    assert {r.verdict for r in again.select("verdict").distinct().collect()} == {"ALREADY_POSTED"}
    one, two = load_bank(spark, first), load_bank(spark, second)
    assert rows_of(_posted(one)) == rows_of(_posted(two))
    assert rows_of(one.accounts) == rows_of(two.accounts)


def test_amended_bank_holds_exact_amounts(spark, scratch):
    """One account with one deposit, changed to a very large amount (made up for the test)."""
    path, out, noon = f"{scratch}/one-deposit", f"{scratch}/amended", dt.datetime(2024, 1, 5, 12)
    large = Decimal("987654321098.7653")
    rows = {
        "accounts": [(1, "A", None, "BR1", "SB", noon, Decimal(2000), None, "O")],
        "txns": [(n, noon, 1, "BR1", "CD", None, None, Decimal(100), 7) for n in (1, 2)],
        "txn_amendments": [(1, 1, large, 8, noon), (2, 2, None, 8, noon)],
        "users": [(8, "B", "MANAGER", "BR1")],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, TABLES[name]).write.parquet(f"{path}/{name}.parquet")
    jp.amendment_run(spark, path, out=out)
    bank = load_bank(spark, out)
    assert {r.tno: r.txnamt for r in bank.txns.collect()} == {1: large, 2: Decimal(100)}
    account = bank.accounts.first()
    assert (account.name, account.cbal, account.ubal) == ("A", large + 1900, None)
    assert bank.txn_amendments.count() == 0


def test_debited_accounts_keep_all_rows_and_columns(spark, odd_dir, scratch):
    out = f"{scratch}/debited"
    debits = jl.debit_penalties(spark, odd_dir, out=out)
    old, new = load_bank(spark, odd_dir).accounts, load_bank(spark, out).accounts
    assert rows_of(old.drop("cbal", "ubal")) == rows_of(new.drop("cbal", "ubal"))
    assert rows_of(new.join(debits, "acid", "left_semi").select("acid", "cbal").distinct()) == rows_of(debits.select("acid", "cbal"))


def test_a_ledger_is_freed_of_copies_in_the_shuffle_that_sorts_it(spark, scratch):
    """Three transactions, one of them sent twice (made up for the test)."""
    noon = dt.datetime(2024, 1, 5, 12)
    rows = spark.createDataFrame([(n, noon, 1, "BR1", "CD", None, None, Decimal(100), 7) for n in (1, 2, 2, 3)], TABLES["txns"])
    path = write_table(with_txn_month(rows), f"{scratch}/no-copies", ["txn_month"], ["tno"], distinct=True)
    assert sorted(r.tno for r in spark.read.parquet(path).collect()) == [1, 2, 3]
    plan = with_txn_month(rows).repartitionByRange("txn_month", "tno").distinct()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
