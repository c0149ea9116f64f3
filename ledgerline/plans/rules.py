"""Jobs for the integrity rules; rules that change a table write a new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import rules as r
from ledgerline.plans.output import Snapshot
from ledgerline.plans.params import bank_job
from ledgerline.sources.bank import load_bank

DEFAULT_DELETE_REQUEST = ("SB", "PP", "ZZ")

duplicate_keys = bank_job(r.duplicate_keys)
default_dates = bank_job(r.default_dates)
stale_cheques = bank_job(r.stale_cheques)
inactive_account_txns = bank_job(r.inactive_account_txns)
insufficient_funds = bank_job(r.insufficient_funds)
excessive_amendments = bank_job(r.excessive_amendments)
excess_withdrawals = bank_job(r.excess_withdrawals)
excess_deposits = bank_job(r.excess_deposits)
incomplete_cheques = bank_job(r.incomplete_cheques)
orphans = bank_job(r.orphans)
negative_amounts = bank_job(r.negative_amounts)
invalid_types = bank_job(r.invalid_types)
uncleared_below_cleared = bank_job(r.uncleared_below_cleared)
repair_uncleared = bank_job(r.repair_uncleared)
below_minimum = bank_job(r.below_minimum)
post_balances = bank_job(r.post_balances)
minimum_balance_breaches = bank_job(r.minimum_balance_breaches)
count_penalties = bank_job(r.count_penalties, all_posted=True)
withdrawal_penalties = bank_job(r.withdrawal_penalties, all_posted=True)


def restrict_delete(spark: SparkSession, path: str, pids=DEFAULT_DELETE_REQUEST, out: str | None = None) -> DataFrame:
    """Delete the requested product codes that have no accounts; write the remaining products and
    the per-code outcomes; return the outcomes."""
    outcomes, remaining = r.restrict_delete(load_bank(spark, path), list(pids))
    snap = Snapshot(spark, "restrict_delete", out)
    snap.save("products", remaining)
    return snap.save("delete_outcomes", outcomes)


def change_status(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply requested status changes (closing an account with cheques in transit is refused);
    write the new accounts snapshot and the outcomes; return the outcomes."""
    outcomes, accounts = r.change_status(load_bank(spark, path))
    snap = Snapshot(spark, "change_status", out)
    snap.save("accounts", accounts)
    return snap.save("status_outcomes", outcomes)


def route_high_value(
    spark: SparkSession, path: str, threshold: int = 50000, mode: str = "divert", out: str | None = None
) -> DataFrame:
    """Divert ledger rows over ``threshold`` to the high-value table; write both tables; return the
    high-value rows."""
    high, remaining = r.route_high_value(load_bank(spark, path), threshold, mode)
    snap = Snapshot(spark, "route_high_value", out)
    snap.save("txns", remaining)
    return snap.save("high_value_txns", high)
