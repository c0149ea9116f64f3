"""Jobs for loading and changing the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import changes as c
from ledgerline.operators.base import ledger
from ledgerline.operators.rules import route_high_value
from ledgerline.plans.output import Snapshot, ensure_checkpoint_dir
from ledgerline.plans.params import bank_job
from ledgerline.schema import TABLES

DIMENSION_TABLES = ("regions", "branches", "products", "users")
from ledgerline.sources.bank import load_bank

update_amounts = bank_job(c.update_amounts)
delete_amended = bank_job(c.delete_amended)


def scan_bank(spark: SparkSession, path: str) -> DataFrame:
    """Open every bank table with its declared schema (a table with any file whose columns or types differ
    is refused with :class:`ledgerline.sources.SchemaMismatch`), normalise codes in all of them, and
    return the normalised transactions."""
    bank = load_bank(spark, path, normalise=True)
    for name in TABLES:
        bank.checked(name)
    return bank.txns


def append_txns(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Append the incoming batch to the ledger, numbering unnumbered rows after the largest tno;
    write the appended ledger as a new snapshot and return it."""
    ensure_checkpoint_dir(spark)
    appended = c.append_txns(load_bank(spark, path))
    return Snapshot(spark, "append_txns", out).save("txns", appended)


def write_snapshot(spark: SparkSession, path: str, threshold: int = 50000, out: str | None = None) -> DataFrame:
    """Persist the ledger by month (``txn_month`` directories, so date-bounded reads prune), the
    high-value rows and the account balances into a new snapshot, with the dimension tables beside
    them so the snapshot opens as a bank again; return the ledger part."""
    bank = load_bank(spark, path)
    high, remaining = route_high_value(bank, threshold, rows=c.with_txn_month(ledger(bank)))
    snap = Snapshot(spark, "write_snapshot", out)
    snap.save("high_value_txns", high.unionByName(c.with_txn_month(bank.high_value_txns)))
    snap.save("accounts", bank.accounts)
    for name in DIMENSION_TABLES:
        snap.save(name, bank.table(name))
    ledger_part = snap.save("txns", remaining, partition_by=["txn_month"], sort_within=["tno"])
    snap.record(unique_tno="true")  # later jobs over this snapshot skip the de-duplication
    return ledger_part


__all__ = ["append_txns", "delete_amended", "scan_bank", "update_amounts", "write_snapshot"]
