"""Table changes on immutable snapshots: append, keyed update, keyed delete.

Parquet cannot be updated in place, so each change is a DataFrame that describes the whole new table;
:mod:`ledgerline.sources.snapshot` writes it into a fresh directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.base import ledger
from ledgerline.operators.oracle_sql import with_base
from ledgerline.operators.rules import latest_per_key
from ledgerline.schema import TXN_COLUMNS

_ROW_BITS = 33  # monotonically_increasing_id(): partition index above bit 33, row index below


def number_rows(df: DataFrame, first, column: str = "tno") -> DataFrame:
    """Give the rows of ``df`` the consecutive numbers ``first, first + 1, ...`` (order left open).

    Distributed two-pass numbering: every partition counts its rows, the per-partition counts
    (one row per partition, so bounded by the task count) are prefix-summed, and each row adds its
    partition's offset to its index inside the partition.  ``df`` must be materialised (e.g.
    checkpointed) so that both passes see the same partitions."""
    mid = F.monotonically_increasing_id()
    tagged = df.withColumn("_part", F.shiftright(mid, _ROW_BITS)).withColumn(
        "_idx", mid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(column, (F.lit(first) + F.col("_off") + F.col("_idx")).cast("long"))
        .drop("_part", "_idx", "_off")
    )


def number_batch(bank, batch: DataFrame | None = None, share_copies: bool = False) -> DataFrame:
    """The batch with every missing ``tno`` filled with ``M+1 .. M+k``, M being the largest ``tno``
    of ledger and batch together (which row gets which number is left open).

    With ``share_copies`` identical unnumbered rows (re-sent copies) get one number together, so
    later steps can recognise them as repeats."""
    batch = (bank.txn_batch if batch is None else batch).select(*TXN_COLUMNS)
    top = bank.txns.select("tno").unionByName(batch.select("tno")).agg(F.max("tno").alias("m"))
    first = F.coalesce(top.scalar(), F.lit(0)) + 1
    unnumbered = batch.filter(F.col("tno").isNull()).drop("tno")
    if share_copies:
        distinct = unnumbered.distinct().checkpoint()  # stable partitions for numbering
        numbers = number_rows(distinct, first)
        cols = distinct.columns
        cond = [unnumbered[c].eqNullSafe(numbers[c]) for c in cols]
        numbered = unnumbered.join(numbers, cond, "inner").select(
            numbers["tno"], *[unnumbered[c] for c in cols]
        ).select(*TXN_COLUMNS)
    else:
        numbered = number_rows(unnumbered.checkpoint(), first).select(*TXN_COLUMNS)
    return batch.filter(F.col("tno").isNotNull()).unionByName(numbered)


def with_high_value(bank):
    """``bank`` with the high-value transactions back in its ledger: everything that moved a balance."""
    if not bank.has("high_value_txns"):
        return bank
    high = with_txn_month(bank.high_value_txns).select(*bank.txns.columns)
    return bank.with_table("txns", bank.txns.unionByName(high), unique=bank.unique_tno)


def replace_balances(accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """``accounts`` with ``cbal`` and ``ubal`` of the accounts listed in ``balances``; every row and
    all other columns stay."""
    new = balances.select("acid", F.struct(*[F.col(c).cast("decimal(19,4)").alias(c) for c in ("cbal", "ubal")]).alias("_new"))
    return accounts.join(new, "acid", "left").select(
        *[
            F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c)
            if c in ("cbal", "ubal") else F.col(c)
            for c in accounts.columns
        ]
    )


def append_txns(bank, batch: DataFrame | None = None) -> DataFrame:
    """The ledger with the batch appended, unnumbered batch rows numbered by :func:`number_batch`.
    Every input row is kept, repeats included."""
    return bank.txns.select(*TXN_COLUMNS).unionByName(number_batch(bank, batch))


def apply_latest_changes(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    flag: str = "amended",
) -> DataFrame:
    """Keyed update: every ``key`` of ``table`` with changes takes the ``value`` of its last change
    by ``order``; changes for unknown keys are ignored; ``flag`` marks updated rows."""
    latest = latest_per_key(changes, key, order, [value]).withColumnRenamed(value, "_new")
    joined = table.join(latest, key, "left")
    return joined.select(
        *[
            F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col(c)).alias(c)
            if c == value else F.col(c)
            for c in table.columns
        ],
        F.col("_new").isNotNull().alias(flag),
    )


def update_amounts(bank) -> DataFrame:
    """Ledger amounts replaced by each transaction's latest requested amount (null requests
    ignored; latest ``changed_at``, then larger ``change_id``)."""
    changes = bank.txn_amendments.filter(F.col("txnamt").isNotNull())
    return apply_latest_changes(ledger(bank), changes, "tno", ["changed_at", "change_id"], "txnamt")


UPDATE_AMOUNTS_SQL = with_base("""
, ch AS (SELECT tno, arg_max(txnamt, (changed_at, change_id)) AS new_amt
         FROM txn_amendments WHERE txnamt IS NOT NULL GROUP BY tno)
SELECT l.tno, l.dot, l.acid, l.brid, l.txntype, l.chqno, l.chqdate,
       coalesce(ch.new_amt, l.txnamt) AS txnamt, l.uid, ch.tno IS NOT NULL AS amended
FROM ledger l LEFT JOIN ch ON ch.tno = l.tno""")


def delete_rows(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keyed delete: the rows of ``table`` whose ``key`` is not listed in ``keys``."""
    listed = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    return table.join(listed, key, "left_anti")


def delete_amended(bank) -> DataFrame:
    """The raw ledger (repeats kept) without the transactions named in the amendment requests."""
    return delete_rows(bank.txns, bank.txn_amendments, "tno").select(*TXN_COLUMNS)


DELETE_AMENDED_SQL = """
SELECT * FROM txns WHERE tno NOT IN (SELECT tno FROM txn_amendments)"""


SCAN_BANK_SQL = """
SELECT tno, dot, acid, upper(rtrim(brid)) AS brid, upper(rtrim(txntype)) AS txntype, chqno, chqdate,
       txnamt, uid FROM txns"""

WRITE_SNAPSHOT_SQL = """
SELECT *, CAST(date_trunc('month', dot) AS DATE) AS txn_month FROM (SELECT DISTINCT * FROM txns)
WHERE txnamt IS NULL OR txnamt <= 50000"""


def with_txn_month(df: DataFrame) -> DataFrame:
    """Add ``txn_month``, the first day of ``dot``'s month: the snapshot's directory key."""
    return df.withColumn("txn_month", F.trunc(F.col("dot").cast("date"), "month"))


def months_of(txns: DataFrame) -> list[str]:
    """The months of ``txns`` by their first days, '' for rows without a date; one value per calendar month."""
    return [r[0] for r in with_txn_month(txns).select(_month_name()).distinct().collect()]


def ledger_months(bank, months: Sequence[str]) -> DataFrame:
    """The ledger's rows of ``months``; on a ledger stored by month, only their folders are read."""
    stored = bank.txns if "txn_month" in bank.txns.columns else with_txn_month(bank.txns)
    return ledger(bank.with_table("txns", stored, unique=bank.unique_tno), where=_month_name().isin(list(months)))


def _month_name():
    return F.coalesce(F.col("txn_month").cast("string"), F.lit(""))
