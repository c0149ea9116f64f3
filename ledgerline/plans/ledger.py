"""Jobs for validating and posting the incoming batch, penalties and amendments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import ledger as lg
from ledgerline.operators.changes import replace_balances, with_high_value
from ledgerline.operators.rules import penalty_days
from ledgerline.plans.output import Snapshot
from ledgerline.plans.params import bank_job
from ledgerline.sources.bank import load_bank

post_ledger = bank_job(lg.post_ledger)
amendment_outcomes = bank_job(lg.amendment_outcomes, all_posted=True)


def validate_batch(spark: SparkSession, path: str, atomic: bool = False, out: str | None = None) -> DataFrame:
    """Tag each batch row with its violations; write accepted rows and quarantine rejected rows with
    their reasons; return every row with ``violations`` and ``accepted``."""
    tagged = lg.validate(load_bank(spark, path), atomic=atomic)
    snap = Snapshot(spark, "validate_batch", out)
    saved = snap.save("validated", tagged)
    snap.save("accepted", saved.filter(F.col("accepted")).drop("violations", "accepted"))
    snap.save("rejected", saved.filter(~F.col("accepted")).drop("accepted"))
    return saved


def debit_penalties(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Debit the monthly-count and daily-withdrawal penalties that no earlier run has charged; write the
    debited accounts and the new charges as a new bank; return the penalties and balances."""
    bank = load_bank(spark, path)
    whole = with_high_value(bank)
    snap = Snapshot(spark, "debit_penalties", out)
    charges = snap.save("charges", lg.open_charges(whole, snap.save("penalty_days", penalty_days(whole))))
    debited = snap.save("debits", lg.debit_penalties(whole, charges))
    snap.save_bank(bank, added={"charges": charges}, accounts=replace_balances(bank.accounts, debited))
    return debited
