"""A stored summary of every account's activity by month and type, kept current from changes alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import code
from ledgerline.operators.base import ledger
from ledgerline.schema import TOTAL

KEYS = ["acid", "month", "txntype"]


def summarised(txns: DataFrame) -> DataFrame:
    """``acid, month, txntype, txn_count, total, last_dot`` of ``txns``; a null key is a value of its own."""
    keys = ["acid", F.trunc(F.col("dot").cast("date"), "month").alias("month"), code("txntype").alias("txntype")]
    return txns.groupBy(*keys).agg(
        F.count("*").alias("txn_count"), F.sum("txnamt").cast(TOTAL).alias("total"), F.max("dot").alias("last_dot")
    )


def activity(bank) -> DataFrame:
    """The summary built from the whole ledger."""
    return summarised(ledger(bank, ["acid", "dot", "txntype", "txnamt"]))


def amended_activity(amended: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What applied amendments change in the summary: the amended transactions count nothing more, and only
    the differences between their new and old amounts are added."""
    moved = outcomes.filter(F.col("outcome") == "APPLIED").groupBy("tno").agg(F.sum(F.col("new_amt") - F.col("old_amt")).alias("_moved"))
    rows = amended.join(moved, "tno").withColumn("txnamt", F.col("_moved"))
    return summarised(rows).withColumn("txn_count", F.lit(0).cast("long"))


def refreshed(stored: DataFrame, change: DataFrame) -> DataFrame:
    """The summary ``stored`` with ``change`` added to it."""
    return stored.unionByName(change).groupBy(*KEYS).agg(
        F.sum("txn_count").alias("txn_count"), F.sum("total").cast(TOTAL).alias("total"), F.max("last_dot").alias("last_dot")
    )


def compared(stored: DataFrame, current: DataFrame) -> DataFrame:
    """``current`` with ``changed``: whether a row is new or differs from ``stored``."""
    values = F.struct("txn_count", "total", "last_dot")
    both = stored.select(*KEYS, values.alias("old"), F.lit(None).cast(current.select(values).schema[0].dataType).alias("new"))
    both = both.unionByName(current.select(*KEYS, F.lit(None).cast(stored.select(values).schema[0].dataType).alias("old"), values.alias("new")))
    rows = both.groupBy(*KEYS).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    return rows.select(*KEYS, "new.*", (~F.col("new").eqNullSafe(F.col("old"))).alias("changed"))
