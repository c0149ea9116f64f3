"""The two cleaned views every question starts from: the ledger and the account master.

* The **ledger** is ``txns`` with one row per ``tno``.  Re-sent copies are identical rows, so a
  ``DISTINCT`` over the columns a job needs removes them.  Filters and the column list are applied
  *before* the distinct: copies agree on every column, so this is exact, and it lets Catalyst push
  the date bounds into the Parquet scan and shuffle only the needed columns.
* The **account master** is ``accounts`` with exact copies collapsed and every ``acid`` that still has
  several different rows left out (such an account cannot be trusted either way).  Copies share their
  ``acid``, so one hash exchange on ``acid`` serves both the distinct and the count per ``acid``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schema import TXN_COLUMNS


def _cols(cols: Sequence[str] | None, key: str, all_cols: Sequence[str]) -> list[str]:
    if not cols:
        return list(all_cols)
    return list(dict.fromkeys([key, *cols]))


def distinct_rows(
    df: DataFrame,
    key: str,
    cols: Sequence[str] | None = None,
    where: Column | None = None,
    already_unique: bool = False,
) -> DataFrame:
    """One row per ``key`` of a table whose repeated keys are exact copies (``already_unique``
    skips the de-duplication for a table known to hold one row per key)."""
    if where is not None:
        df = df.filter(where)
    df = df.select(*_cols(cols, key, df.columns))
    return df if already_unique else df.distinct()


def ledger(bank, cols: Sequence[str] | None = None, where: Column | None = None) -> DataFrame:
    """The ledger (``txns``, one row per ``tno``), optionally filtered and projected first.  On a
    snapshot whose ledger is recorded as de-duplicated, no shuffle is needed at all."""
    return distinct_rows(
        bank.txns, "tno", cols or TXN_COLUMNS, where, getattr(bank, "unique_tno", False)
    )


def ledger_by_day(bank, cols: Sequence[str], where: Column) -> DataFrame:
    """The ledger's rows in ``where`` with their ``day``, for sums per account and day.

    Copies of a transaction share its account and day, so the shuffle that brings these together serves both
    dropping the copies and adding up; a very busy account is still spread over its days."""
    rows = bank.txns.filter(where).select("tno", "acid", F.col("dot").cast("date").alias("day"), *cols)
    return rows if getattr(bank, "unique_tno", False) else rows.repartition("acid", "day").distinct()


def ledger_for(bank, keys: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Ledger rows of the ``tno`` values listed in ``keys`` only.  The semi-join shuffles the
    ledger by ``tno``, which already co-locates copies, so the de-duplication after it needs no
    further exchange and handles only the requested transactions."""
    wanted = keys.select("tno").filter(F.col("tno").isNotNull()).distinct()
    rows = bank.txns.join(wanted, "tno", "left_semi")
    return rows.select(*_cols(cols or TXN_COLUMNS, "tno", TXN_COLUMNS)).distinct()


def single_version(df: DataFrame, key: str) -> DataFrame:
    """Exact copies collapsed; keys that still have several different rows are dropped."""
    w = Window.partitionBy(key)
    return (
        df.repartition(key)
        .distinct()
        .withColumn("_versions", F.count(F.lit(1)).over(w))
        .filter(F.col("_versions") == 1)
        .drop("_versions")
    )


def account_master(bank, cols: Sequence[str] | None = None) -> DataFrame:
    """Accounts with exact copies collapsed and ambiguous ``acid`` values left out."""
    master = single_version(bank.accounts, "acid")
    return master.select(*_cols(cols, "acid", master.columns)) if cols else master


def per_row(accounts: DataFrame) -> DataFrame:
    """``accounts`` for a join with single transactions, where one account may own a large share of them.

    Spark splits such an account's partition only if both inputs come straight from a shuffle made for the
    join.  De-duplicated accounts are already partitioned by ``acid`` and would skip that shuffle; a
    computed ``acid`` (all bits inverted twice) brings it back.  It moves accounts only, which are few
    beside their transactions.  A step after the join that groups by ``acid`` and other columns must
    repartition first, or it would rely on the join keeping each account in one task."""
    return accounts.withColumn("acid", F.bitwise_not(F.bitwise_not("acid")))
