"""What every account's transactions add up to in each month, stored beside the ledger.

A statement's opening balance is the current one minus all that moved since.  With these sums, a statement of any
month reads the transactions of that month only.  Runs that add or amend transactions append what they change, so
the sums of one account and month may lie in several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import code, signed_amount
from ledgerline.operators.base import ledger
from ledgerline.schema import TOTAL, TXN_TYPES


def month_nets(txns: DataFrame) -> DataFrame:
    """``acid, month, net`` of ``txns``; rows without account, date, amount or known type move no statement."""
    kept = txns.filter(code("txntype").isin(*TXN_TYPES) & F.col("acid").isNotNull() & F.col("dot").isNotNull())
    return (
        kept.groupBy("acid", F.trunc(F.col("dot").cast("date"), "month").alias("month"))
        .agg(F.sum(signed_amount()).cast(TOTAL).alias("net"))
        .filter(F.col("net").isNotNull())
    )


def ledger_nets(bank) -> DataFrame:
    """The sums of the whole ledger, each transaction counted once."""
    return month_nets(ledger(bank, ["acid", "dot", "txntype", "txnamt"]))


def amended_nets(amended: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What applied amendments add to the sums: the differences between new and old amounts."""
    change = F.col("new_amt") - F.col("old_amt")
    moved = outcomes.filter(F.col("outcome") == "APPLIED").groupBy("tno").agg(F.sum(change).alias("_moved"))
    return month_nets(amended.join(moved, "tno").withColumn("txnamt", F.col("_moved")))


def net_since(bank, start) -> DataFrame:
    """``acid, _since_start``: what has moved each account since ``start``, the first moment of a month."""
    later = bank.month_nets.filter(F.col("month") >= start.cast("date"))
    return later.groupBy("acid").agg(F.sum("net").alias("_since_start"))
