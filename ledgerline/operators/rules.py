"""Integrity rules as table-wide jobs.

Each rule returns the offending (or computed) rows of a whole table instead of refusing one insert
at a time: a rule that rejects becomes a quarantine with a reason, a rule that charges becomes a
penalty table.  Order-dependent rules (daily and monthly counts) number rows with a window on
``(account, period)`` ordered by ``dot, tno``, in hourly chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import as_timestamp, code, signed_amount
from ledgerline.functions.dates import month_start
from ledgerline.operators.base import account_master, ledger, ledger_by_day, ledger_for, per_row
from ledgerline.operators.oracle_sql import with_base
from ledgerline.operators.skew import hour_chunk, ordered_running
from ledgerline.schema import (
    CASH_DEPOSIT,
    CASH_WITHDRAWAL,
    CHEQUE_DEPOSIT,
    OPEN,
    PENALTY,
    TOTAL,
    TXN_COLUMNS,
    TXN_TYPES,
)

DEFAULT_MINIMUMS = {"SB": 1000}


# --- r01 -------------------------------------------------------------------------------------------

def duplicate_keys(bank) -> DataFrame:
    """Key values occurring in more than one row of accounts, branches, products or regions."""
    keyed = [
        ("accounts", bank.accounts, F.col("acid").cast("string")),
        ("branches", bank.branches, code("brid")),
        ("products", bank.products, code("pid")),
        ("regions", bank.regions, F.col("rid").cast("string")),
    ]
    parts = [
        df.groupBy(key.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit(entity).alias("entity"), "key_value", "n")
        for entity, df, key in keyed
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_KEYS_SQL = """
SELECT 'accounts' AS entity, CAST(acid AS VARCHAR) AS key_value, count(*) AS n
FROM accounts GROUP BY acid HAVING count(*) > 1
UNION ALL SELECT 'branches', upper(rtrim(brid)), count(*) FROM branches GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'products', upper(rtrim(pid)), count(*) FROM products GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'regions', CAST(rid AS VARCHAR), count(*) FROM regions GROUP BY rid HAVING count(*) > 1"""


# --- r02, r03 --------------------------------------------------------------------------------------

def default_dates(bank, as_of) -> DataFrame:
    """Missing transaction dates filled with the run time ``as_of``; ``defaulted`` marks them."""
    rows = ledger(bank)
    return rows.select(
        *[
            F.coalesce(F.col("dot"), as_timestamp(as_of)).alias("dot") if c == "dot" else F.col(c)
            for c in TXN_COLUMNS
        ],
        F.col("dot").isNull().alias("defaulted"),
    )


DEFAULT_DATES_SQL = with_base("""
SELECT tno, coalesce(dot, TIMESTAMP '2024-01-31 18:00:00') AS dot, acid, brid, txntype, chqno,
       chqdate, txnamt, uid, dot IS NULL AS defaulted
FROM ledger""")


def stale_condition(months: int = 6) -> Column:
    """A cheque deposit whose cheque is dated more than ``months`` calendar months before ``dot``."""
    return (code("txntype") == CHEQUE_DEPOSIT) & (
        F.col("chqdate") < F.timestamp_add("MONTH", F.lit(-months), F.col("dot"))
    )


def stale_cheques(bank, months: int = 6) -> DataFrame:
    """Cheque deposits whose cheque is dated more than ``months`` months before the transaction."""
    return ledger(bank, ["acid", "dot", "chqdate"], stale_condition(months))


STALE_CHEQUES_SQL = with_base("""
SELECT tno, acid, dot, chqdate FROM ledger
WHERE upper(rtrim(txntype)) = 'CQD' AND chqdate < dot - INTERVAL 6 MONTH""")


# --- r04 -------------------------------------------------------------------------------------------

def open_accounts(bank) -> DataFrame:
    """acids of the master whose status is open."""
    return account_master(bank, ["acid", "status"]).filter(code("status") == OPEN).select("acid")


def inactive_account_txns(bank) -> DataFrame:
    """Transactions on accounts that are not open: closed, inoperative, unknown status or unknown
    account; ``status`` is the master's normalised status (null when there is none)."""
    status = account_master(bank, ["acid", "status"]).select("acid", code("status").alias("status"))
    # Row-wise up to the end, so copies are collapsed after the filter, over flagged rows only.
    return (
        bank.txns.select("tno", "acid")
        .join(per_row(status), "acid", "left")
        .filter(F.col("status").isNull() | (F.col("status") != OPEN))
        .select("tno", "acid", "status")
        .repartition("tno")
        .distinct()
    )


INACTIVE_ACCOUNT_SQL = with_base("""
SELECT l.tno, l.acid, upper(rtrim(m.status)) AS status
FROM ledger l LEFT JOIN master m ON m.acid = l.acid
WHERE m.status IS NULL OR upper(rtrim(m.status)) <> 'O'""")


def _batch_withdrawals(bank) -> DataFrame:
    cbal = account_master(bank, ["acid", "cbal"])
    return bank.txn_batch.filter(code("txntype") == CASH_WITHDRAWAL).join(per_row(cbal), "acid", "inner")


def insufficient_funds(bank) -> DataFrame:
    """Batch withdrawals larger than the stored cleared balance (each row judged alone)."""
    return _batch_withdrawals(bank).filter(F.col("txnamt") > F.col("cbal")).select(
        "tno", "dot", "acid", "txntype", "txnamt", "cbal"
    )


INSUFFICIENT_FUNDS_SQL = with_base("""
SELECT b.tno, b.dot, b.acid, b.txntype, b.txnamt, m.cbal
FROM txn_batch b JOIN master m ON m.acid = b.acid
WHERE upper(rtrim(b.txntype)) = 'CW' AND b.txnamt > m.cbal""")


# --- r05 -------------------------------------------------------------------------------------------

def tellers(bank) -> DataFrame:
    return bank.users.filter(code("desgn") == "TELLER").select("uid")


def excessive_amendments(bank, pct: int = 10) -> DataFrame:
    """Amount changes by tellers moving a transaction's amount by more than ``pct`` percent
    (compared in exact decimals; exactly ``pct`` percent is allowed)."""
    old = ledger_for(bank, bank.txn_amendments, ["txnamt"]).withColumnRenamed("txnamt", "old_amt")
    changes = bank.txn_amendments.select("change_id", "tno", "uid", F.col("txnamt").alias("new_amt"))
    return (
        changes.join(tellers(bank), "uid", "left_semi")
        .join(old, "tno")
        .filter(
            (F.abs(F.col("new_amt") - F.col("old_amt")) * 100) > (F.abs(F.col("old_amt")) * pct)
        )
        .select("change_id", "tno", "uid", "old_amt", "new_amt")
    )


EXCESSIVE_AMENDMENTS_SQL = with_base("""
SELECT a.change_id, a.tno, a.uid, l.txnamt AS old_amt, a.txnamt AS new_amt
FROM txn_amendments a JOIN ledger l ON l.tno = a.tno
WHERE a.uid IN (SELECT uid FROM users WHERE upper(rtrim(desgn)) = 'TELLER')
  AND abs(a.txnamt - l.txnamt) * 100 > abs(l.txnamt) * 10""")


# --- r06, r07 --------------------------------------------------------------------------------------

def _numbered(bank, txntype: str, period: Column, period_name: str, limit: int) -> DataFrame:
    cond = (code("txntype") == txntype) & F.col("acid").isNotNull() & F.col("dot").isNotNull()
    rows = ledger(bank, ["acid", "dot"], cond).withColumn(period_name, period)
    numbered = ordered_running(
        rows, ["acid", period_name], ["dot", "tno"], number="seq", chunk=hour_chunk("dot")
    )
    return numbered.filter(F.col("seq") > limit).select("tno", "acid", period_name, "seq")


def excess_withdrawals(bank, limit: int = 3) -> DataFrame:
    """The 4th and later cash withdrawals of an account on one calendar day."""
    return _numbered(bank, CASH_WITHDRAWAL, F.col("dot").cast("date"), "day", limit)


def excess_deposits(bank, limit: int = 3) -> DataFrame:
    """The 4th and later cash deposits of an account in one calendar month."""
    return _numbered(bank, CASH_DEPOSIT, month_start("dot").cast("date"), "month", limit)


EXCESS_WITHDRAWALS_SQL = with_base("""
, r AS (SELECT tno, acid, CAST(dot AS DATE) AS day,
               row_number() OVER (PARTITION BY acid, CAST(dot AS DATE) ORDER BY dot, tno) AS seq
        FROM ledger WHERE upper(rtrim(txntype)) = 'CW' AND acid IS NOT NULL AND dot IS NOT NULL)
SELECT tno, acid, day, CAST(seq AS INTEGER) AS seq FROM r WHERE seq > 3""")

EXCESS_DEPOSITS_SQL = with_base("""
, r AS (SELECT tno, acid, CAST(date_trunc('month', dot) AS DATE) AS month,
               row_number() OVER (PARTITION BY acid, date_trunc('month', dot) ORDER BY dot, tno) AS seq
        FROM ledger WHERE upper(rtrim(txntype)) = 'CD' AND acid IS NOT NULL AND dot IS NOT NULL)
SELECT tno, acid, month, CAST(seq AS INTEGER) AS seq FROM r WHERE seq > 3""")


# --- r08, r10, r11 ---------------------------------------------------------------------------------

def missing_cheque_condition() -> Column:
    return (code("txntype") == CHEQUE_DEPOSIT) & (F.col("chqno").isNull() | F.col("chqdate").isNull())


def incomplete_cheques(bank) -> DataFrame:
    """Cheque deposits missing the cheque number or date, with a flag for each."""
    rows = ledger(bank, ["acid", "chqno", "chqdate"], missing_cheque_condition())
    return rows.select(
        "tno", "acid",
        F.col("chqno").isNull().alias("missing_chqno"),
        F.col("chqdate").isNull().alias("missing_chqdate"),
    )


INCOMPLETE_CHEQUES_SQL = with_base("""
SELECT tno, acid, chqno IS NULL AS missing_chqno, chqdate IS NULL AS missing_chqdate FROM ledger
WHERE upper(rtrim(txntype)) = 'CQD' AND (chqno IS NULL OR chqdate IS NULL)""")


def negative_amounts(bank) -> DataFrame:
    """Transactions with a negative amount (zero is allowed)."""
    return ledger(bank, ["acid", "txnamt"], F.col("txnamt") < 0)


NEGATIVE_AMOUNTS_SQL = with_base("SELECT tno, acid, txnamt FROM ledger WHERE txnamt < 0")


def invalid_type_condition() -> Column:
    """A type outside CW, CD, CQD; a null type passes, as a check constraint does on unknown."""
    return code("txntype").isNotNull() & ~code("txntype").isin(*TXN_TYPES)


def invalid_types(bank) -> DataFrame:
    """Transactions whose normalised type is not CW, CD or CQD."""
    return ledger(bank, ["txntype"], invalid_type_condition()).select(
        "tno", code("txntype").alias("txntype")
    )


INVALID_TYPES_SQL = with_base("""
SELECT tno, upper(rtrim(txntype)) AS txntype FROM ledger
WHERE txntype IS NOT NULL AND upper(rtrim(txntype)) NOT IN ('CW', 'CD', 'CQD')""")


# --- r09 -------------------------------------------------------------------------------------------

def restrict_delete_keys(
    spark,
    parent: DataFrame,
    parent_key: Column,
    child: DataFrame,
    child_key: Column,
    keys: Sequence,
) -> tuple[DataFrame, DataFrame]:
    """Refuse to delete parent keys that child rows still reference; delete the others.

    ``keys`` are the requested keys, already in the form ``parent_key`` and ``child_key`` produce
    (for codes: trimmed and upper-cased).  Returns ``(outcomes, remaining_parent)``: per requested
    key 'BLOCKED' (with the number of referencing child rows), 'DELETED' or 'ABSENT'.  Each key is
    judged alone.  The request list is small and given by the caller, so it is a literal table."""
    wanted = sorted(set(keys))
    requested = spark.createDataFrame([(k,) for k in wanted], ["key"])
    kind = requested.schema["key"].dataType
    held = (
        child.select(child_key.cast(kind).alias("key"))
        .filter(F.col("key").isin(wanted))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("held"))
    )
    listed = (
        parent.select(parent_key.cast(kind).alias("key")).filter(F.col("key").isin(wanted)).distinct()
        .withColumn("listed", F.lit(True))
    )
    outcomes = requested.join(held, "key", "left").join(listed, "key", "left").select(
        "key",
        F.when(F.col("held") > 0, "BLOCKED").when(F.col("listed"), "DELETED").otherwise("ABSENT").alias("outcome"),
        F.coalesce(F.col("held"), F.lit(0)).cast("long").alias("references"),
    )
    deleted = outcomes.filter(F.col("outcome") == "DELETED").select(F.col("key").alias("_deleted"))
    remaining = parent.join(deleted, parent_key.cast(kind) == deleted["_deleted"], "left_anti")
    return outcomes, remaining


def restrict_delete(bank, pids: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Refuse to delete products that still have accounts; delete the others.

    Returns ``(outcomes, remaining_products)``: one outcome per requested code ('BLOCKED' with the
    number of accounts, 'DELETED', or 'ABSENT'), and the products table without deleted codes.
    Codes compare trimmed and upper-cased, in accounts too."""
    codes = [p.rstrip().upper() for p in pids]
    outcomes, remaining = restrict_delete_keys(
        bank.spark, bank.products, code(bank.products["pid"]), bank.accounts, code(bank.accounts["pid"]), codes
    )
    return outcomes.select(
        F.col("key").alias("pid"), "outcome", F.col("references").alias("accounts")
    ), remaining


RESTRICT_DELETE_SQL = """
WITH req(pid) AS (VALUES ('SB'), ('PP'), ('ZZ')),
held AS (SELECT upper(rtrim(pid)) AS pid, count(*) AS n FROM accounts GROUP BY 1),
listed AS (SELECT DISTINCT upper(rtrim(pid)) AS pid FROM products)
SELECT r.pid, CASE WHEN held.n > 0 THEN 'BLOCKED' WHEN listed.pid IS NOT NULL THEN 'DELETED'
                   ELSE 'ABSENT' END AS outcome, coalesce(held.n, 0) AS accounts
FROM req r LEFT JOIN held ON held.pid = r.pid LEFT JOIN listed ON listed.pid = r.pid"""


def orphans(bank, tables: Sequence[str] = ("txns", "accounts", "branches")) -> DataFrame:
    """Child rows of ``tables`` whose foreign key names a missing parent, over the six relationships.

    Output is distinct, so re-sent transaction copies need no separate de-duplication."""
    txns = bank.txns
    acc = bank.accounts
    branch_ids = bank.branches.select(code("brid").alias("parent")).distinct()
    parts = [
        ("txns.acid", txns, F.col("tno"), F.col("acid"), acc.select(F.col("acid").alias("parent")).distinct()),
        ("txns.brid", txns, F.col("tno"), code("brid"), branch_ids),
        ("txns.uid", txns, F.col("tno"), F.col("uid"), bank.users.select(F.col("uid").alias("parent")).distinct()),
        ("accounts.brid", acc, F.col("acid"), code("brid"), branch_ids),
        ("accounts.pid", acc, F.col("acid"), code("pid"),
         bank.products.select(code("pid").alias("parent")).distinct()),
        ("branches.rid", bank.branches, code("brid"), F.col("rid"),
         bank.regions.select(F.col("rid").alias("parent")).distinct()),
    ]
    out = None
    for relation, child, child_key, fk, parent in parts:
        if relation.split(".")[0] not in tables:
            continue
        refs = child.select(child_key.cast("string").alias("child_key"), fk.alias("fk")).filter(
            F.col("fk").isNotNull()
        )
        missing = refs.join(parent, refs["fk"] == parent["parent"], "left_anti").select(
            F.lit(relation).alias("relation"), "child_key", F.col("fk").cast("string").alias("missing")
        )
        out = missing if out is None else out.unionByName(missing)
    return out.distinct()


ORPHANS_SQL = """
SELECT DISTINCT 'txns.acid' AS relation, CAST(tno AS VARCHAR) AS child_key, CAST(acid AS VARCHAR) AS missing
FROM txns WHERE acid IS NOT NULL AND acid NOT IN (SELECT acid FROM accounts)
UNION SELECT 'txns.brid', CAST(tno AS VARCHAR), upper(rtrim(brid)) FROM txns
WHERE brid IS NOT NULL AND upper(rtrim(brid)) NOT IN (SELECT upper(rtrim(brid)) FROM branches)
UNION SELECT 'txns.uid', CAST(tno AS VARCHAR), CAST(uid AS VARCHAR) FROM txns
WHERE uid IS NOT NULL AND uid NOT IN (SELECT uid FROM users)
UNION SELECT 'accounts.brid', CAST(acid AS VARCHAR), upper(rtrim(brid)) FROM accounts
WHERE brid IS NOT NULL AND upper(rtrim(brid)) NOT IN (SELECT upper(rtrim(brid)) FROM branches)
UNION SELECT 'accounts.pid', CAST(acid AS VARCHAR), upper(rtrim(pid)) FROM accounts
WHERE pid IS NOT NULL AND upper(rtrim(pid)) NOT IN (SELECT upper(rtrim(pid)) FROM products)
UNION SELECT 'branches.rid', upper(rtrim(brid)), CAST(rid AS VARCHAR) FROM branches
WHERE rid IS NOT NULL AND rid NOT IN (SELECT rid FROM regions)"""


# --- r12, r13, r14 ---------------------------------------------------------------------------------

def latest_per_key(df: DataFrame, key: str, order: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """For each ``key``, the values of the row that is last by ``order`` (one aggregate, partially
    computed map-side, so a key with many requests costs no more than a key with one)."""
    last = F.max(F.struct(*order, *value_cols))
    return df.groupBy(key).agg(last.alias("_last")).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in value_cols]
    )


def change_status(bank) -> tuple[DataFrame, DataFrame]:
    """Apply requested status changes, refusing to close an account whose cleared and uncleared
    balances differ.  Returns ``(outcomes, accounts_snapshot)``; the snapshot is every accounts row
    with its new status where a change was applied and balances unchanged."""
    req = latest_per_key(
        bank.status_changes, "acid", ["requested_at", "request_id"], ["status"]
    ).select("acid", code("status").alias("requested"))
    m = account_master(bank, ["acid", "status", "cbal", "ubal"])
    refused = (
        (F.col("requested") == "C")
        & F.col("cbal").isNotNull()
        & F.col("ubal").isNotNull()
        & (F.col("cbal") != F.col("ubal"))
    )
    outcomes = m.join(req, "acid").select(
        "acid",
        code("status").alias("old_status"),
        "requested",
        F.when(refused, "REFUSED").otherwise("APPLIED").alias("outcome"),
        F.when(refused, code("status")).otherwise(F.col("requested")).alias("new_status"),
    )
    applied = outcomes.filter(F.col("outcome") == "APPLIED").select("acid", "new_status")
    snapshot = bank.accounts.join(applied, "acid", "left").select(
        *[
            F.coalesce(F.col("new_status"), F.col("status")).alias("status") if c == "status" else F.col(c)
            for c in bank.accounts.columns
        ]
    )
    return outcomes, snapshot


CHANGE_STATUS_SQL = with_base("""
, req AS (SELECT acid, upper(rtrim(arg_max(status, (requested_at, request_id)))) AS requested
          FROM status_changes GROUP BY acid),
j AS (SELECT m.acid, upper(rtrim(m.status)) AS old_status, r.requested,
             r.requested = 'C' AND m.cbal IS NOT NULL AND m.ubal IS NOT NULL AND m.cbal <> m.ubal AS refused
      FROM master m JOIN req r ON r.acid = m.acid)
SELECT acid, old_status, requested,
       CASE WHEN refused THEN 'REFUSED' ELSE 'APPLIED' END AS outcome,
       CASE WHEN refused THEN old_status ELSE requested END AS new_status
FROM j""")


def uncleared_below_cleared(bank) -> DataFrame:
    """Accounts whose uncleared balance is below the cleared balance."""
    return account_master(bank, ["acid", "cbal", "ubal"]).filter(F.col("ubal") < F.col("cbal"))


UNCLEARED_BELOW_CLEARED_SQL = with_base("SELECT acid, cbal, ubal FROM master WHERE ubal < cbal")


def repair_uncleared(bank, pad: int = 10) -> DataFrame:
    """Set ``ubal = cbal + pad`` where ``ubal < cbal``; ``repaired`` marks the changed rows."""
    m = account_master(bank, ["acid", "cbal", "ubal"])
    broken = F.coalesce(F.col("ubal") < F.col("cbal"), F.lit(False))
    return m.select(
        "acid",
        "cbal",
        F.when(broken, F.col("cbal") + F.lit(pad)).otherwise(F.col("ubal")).cast("decimal(19,4)").alias("ubal"),
        broken.alias("repaired"),
    )


REPAIR_UNCLEARED_SQL = with_base("""
SELECT acid, cbal, CASE WHEN ubal < cbal THEN cbal + 10 ELSE ubal END AS ubal,
       coalesce(ubal < cbal, false) AS repaired FROM master""")


def minimum_for(pid: Column, minimums: Mapping[str, int]) -> Column:
    """The minimum balance of the product code ``pid`` (null when it has none)."""
    pairs = []
    for k, v in minimums.items():
        pairs += [F.lit(k.rstrip().upper()), F.lit(Decimal(v)).cast("decimal(19,4)")]
    return F.create_map(*pairs)[code(pid)]


def below_minimum(bank, minimums: Mapping[str, int] | None = None) -> DataFrame:
    """Accounts of a product with a minimum balance whose cleared balance is under it."""
    minimums = minimums or DEFAULT_MINIMUMS
    m = account_master(bank, ["acid", "pid", "cbal"])
    return m.filter(F.col("cbal") < minimum_for(F.col("pid"), minimums)).select(
        "acid", code("pid").alias("pid"), "cbal"
    )


BELOW_MINIMUM_SQL = with_base("""
SELECT acid, upper(rtrim(pid)) AS pid, cbal FROM master
WHERE upper(rtrim(pid)) = 'SB' AND cbal < 1000""")


# --- r15, r16 --------------------------------------------------------------------------------------

def post_balances(bank, batch: DataFrame | None = None) -> DataFrame:
    """Post every batch row to both balances (deposits add, withdrawals subtract, no checks).

    The batch is summed per account first, so the join to the master carries one row per account."""
    batch = bank.txn_batch if batch is None else batch
    signed = signed_amount()
    per_acct = batch.groupBy("acid").agg(
        F.sum(signed).alias("_delta"),
        F.count(F.when(signed != 0, True)).alias("posted"),
    )
    m = account_master(bank, ["acid", "cbal", "ubal"])
    delta = F.coalesce(F.col("_delta"), F.lit(0))
    return m.join(per_acct, "acid", "left").select(
        "acid",
        (F.col("cbal") + delta).cast(TOTAL).alias("cbal"),
        (F.col("ubal") + delta).cast(TOTAL).alias("ubal"),
        F.coalesce(F.col("posted"), F.lit(0)).cast("long").alias("posted"),
    )


POST_BALANCES_SQL = with_base("""
, s AS (SELECT acid,
               sum(CASE WHEN upper(rtrim(txntype)) IN ('CD', 'CQD') THEN txnamt
                        WHEN upper(rtrim(txntype)) = 'CW' THEN -txnamt END) AS delta,
               count(CASE WHEN (CASE WHEN upper(rtrim(txntype)) IN ('CD', 'CQD') THEN txnamt
                                     WHEN upper(rtrim(txntype)) = 'CW' THEN -txnamt END) <> 0
                          THEN 1 END) AS posted
        FROM txn_batch GROUP BY acid)
SELECT m.acid, m.cbal + coalesce(s.delta, 0) AS cbal, m.ubal + coalesce(s.delta, 0) AS ubal,
       coalesce(s.posted, 0) AS posted
FROM master m LEFT JOIN s ON s.acid = m.acid""")


def minimum_balance_breaches(bank, floor: int = 1000) -> DataFrame:
    """Batch withdrawals that would take the stored cleared balance below ``floor``."""
    return _batch_withdrawals(bank).filter(
        (F.col("cbal") - F.col("txnamt")) < F.lit(floor)
    ).select("tno", "dot", "acid", "txnamt", "cbal")


MINIMUM_BALANCE_SQL = with_base("""
SELECT b.tno, b.dot, b.acid, b.txnamt, m.cbal
FROM txn_batch b JOIN master m ON m.acid = b.acid
WHERE upper(rtrim(b.txntype)) = 'CW' AND m.cbal - b.txnamt < 1000""")


# --- r17 -------------------------------------------------------------------------------------------

def route_high_value(
    bank, threshold: int = 50000, mode: str = "divert", rows: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into ``(high_value, remaining)`` by ``txnamt > threshold``.

    The two filters are exact complements (a null amount stays in the ledger).  ``mode='copy'``
    keeps high-value rows in the ledger as well."""
    if mode not in ("divert", "copy"):
        raise ValueError("mode must be 'divert' or 'copy'")
    rows = ledger(bank) if rows is None else rows
    high = F.coalesce(F.col("txnamt") > F.lit(threshold), F.lit(False))
    remaining = rows if mode == "copy" else rows.filter(~high)
    return rows.filter(high), remaining


HIGH_VALUE_SQL = with_base("SELECT * FROM ledger WHERE txnamt > 50000")


# --- r18, r19 --------------------------------------------------------------------------------------

def penalty_days(bank) -> DataFrame:
    """``acid, day, txn_count, cw_total``: each account's transactions and cash withdrawals per day.  Both
    penalty rules can start from these, so a job computing both reads the ledger once."""
    rows = ledger_by_day(bank, ["dot", "txntype", "txnamt"], F.col("acid").isNotNull() & F.col("dot").isNotNull())
    withdrawn = F.when(code("txntype") == CASH_WITHDRAWAL, F.col("txnamt"))
    return rows.groupBy("acid", "day").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum(withdrawn).cast(TOTAL).alias("cw_total")
    )


def count_penalties(bank, free: int = 5, fee: int = 50, days: DataFrame | None = None) -> DataFrame:
    """``fee`` for each transaction after the ``free``-th of an account in a calendar month."""
    if days is None:
        rows = ledger(bank, ["acid", "dot"], F.col("acid").isNotNull() & F.col("dot").isNotNull())
        counts = rows.groupBy("acid", month_start("dot").cast("date").alias("month")).agg(
            F.count(F.lit(1)).alias("txn_count")
        )
    else:
        counts = days.groupBy("acid", F.trunc("day", "month").alias("month")).agg(F.sum("txn_count").alias("txn_count"))
    return counts.filter(F.col("txn_count") > free).withColumn(
        "penalty", ((F.col("txn_count") - free) * fee).cast(PENALTY)
    )


COUNT_PENALTIES_SQL = with_base("""
SELECT acid, CAST(date_trunc('month', dot) AS DATE) AS month, count(*) AS txn_count,
       CAST((count(*) - 5) * 50 AS DECIMAL(18,2)) AS penalty
FROM ledger WHERE acid IS NOT NULL AND dot IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 5""")


def withdrawal_penalty(total: Column, limit: int = 50000, pct: int = 1) -> Column:
    """``pct`` percent of the part of a day's withdrawals above ``limit``, half up to 2 decimals."""
    excess = total - F.lit(limit)
    return F.when(excess > 0, F.round(excess * F.lit(pct) / F.lit(100), 2)).cast(PENALTY)


def withdrawal_penalties(bank, limit: int = 50000, pct: int = 1, days: DataFrame | None = None) -> DataFrame:
    """``pct`` percent of each account's daily cash-withdrawal total above ``limit``."""
    if days is None:
        cond = (
            (code("txntype") == CASH_WITHDRAWAL)
            & F.col("acid").isNotNull()
            & F.col("dot").isNotNull()
            & F.col("txnamt").isNotNull()
        )
        totals = ledger(bank, ["acid", "dot", "txnamt"], cond).groupBy("acid", F.col("dot").cast("date").alias("day")).agg(
            F.sum("txnamt").cast(TOTAL).alias("cw_total")
        )
    else:
        totals = days.select("acid", "day", "cw_total")
    return totals.filter(F.col("cw_total") > limit).withColumn(
        "penalty", withdrawal_penalty(F.col("cw_total"), limit, pct)
    )


WITHDRAWAL_PENALTIES_SQL = with_base("""
SELECT acid, CAST(dot AS DATE) AS day, sum(txnamt) AS cw_total,
       CAST(round((sum(txnamt) - 50000) * 0.01, 2) AS DECIMAL(18,2)) AS penalty
FROM ledger WHERE upper(rtrim(txntype)) = 'CW' AND acid IS NOT NULL AND dot IS NOT NULL
  AND txnamt IS NOT NULL
GROUP BY 1, 2 HAVING sum(txnamt) > 50000""")

