"""The bank's standing views, as lazy DataFrames.

:func:`register_views` also publishes them as temporary views for ``spark.sql`` under their
customary names (``AccountDetails``, ``AccountTransactionSummary`` ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import add_months, code, month_start
from ledgerline.functions.dates import in_period
from ledgerline.functions.codes import text_key
from ledgerline.operators.base import account_master, ledger
from ledgerline.operators.oracle_sql import with_base
from ledgerline.schema import TOTAL


def account_details(bank) -> DataFrame:
    """Account number, holder name and address of every account."""
    return account_master(bank, ["acid", "name", "address"])


ACCOUNT_DETAILS_SQL = with_base("SELECT acid, name, address FROM master")


def account_txn_summary(bank) -> DataFrame:
    """Per account with activity: holder name, time of last transaction, number of transactions.

    The ledger is aggregated per account first (partial aggregation absorbs heavy accounts), so the
    join to the master moves one row per account instead of every transaction."""
    per_acct = (
        ledger(bank, ["acid", "dot"])
        .groupBy("acid")
        .agg(F.max("dot").alias("last_dot"), F.count(F.lit(1)).alias("txn_count"))
    )
    master = account_master(bank, ["acid", "name"])
    return master.join(per_acct, "acid", "inner").select("acid", "name", "last_dot", "txn_count")


ACCOUNT_TXN_SUMMARY_SQL = with_base("""
SELECT m.acid, m.name, max(l.dot) AS last_dot, count(*) AS txn_count
FROM master m JOIN ledger l ON l.acid = m.acid
GROUP BY m.acid, m.name""")


def branch_product_balance(bank) -> DataFrame:
    """Branch-wise, product-wise sum of uncleared balances."""
    return (
        account_master(bank, ["brid", "pid", "ubal"])
        .groupBy(code("brid").alias("brid"), code("pid").alias("pid"))
        .agg(F.sum("ubal").cast(TOTAL).alias("total_ubal"))
    )


BRANCH_PRODUCT_BALANCE_SQL = with_base("""
SELECT upper(rtrim(brid)) AS brid, upper(rtrim(pid)) AS pid, sum(ubal) AS total_ubal
FROM master GROUP BY 1, 2""")


def customer_account_count(bank) -> DataFrame:
    """Number of accounts per holder; a holder is a name compared ignoring case and trailing blanks."""
    return (
        account_master(bank, ["name"])
        .groupBy(text_key("name").alias("name"))
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


CUSTOMER_ACCOUNT_COUNT_SQL = with_base("""
SELECT upper(rtrim(name)) AS name, count(*) AS accounts FROM master GROUP BY 1""")


def month_type_account_totals(bank, as_of) -> DataFrame:
    """Type-wise, account-wise totals for the calendar month containing ``as_of`` (the whole month)."""
    start = month_start(as_of)
    end = add_months(start, 1)
    rows = ledger(
        bank, ["txntype", "acid", "txnamt"], in_period(bank, start, end)
    )
    return rows.groupBy(code("txntype").alias("txntype"), "acid").agg(
        F.sum("txnamt").cast(TOTAL).alias("total")
    )


MONTH_TYPE_ACCOUNT_SQL = with_base("""
SELECT upper(rtrim(txntype)) AS txntype, acid, sum(txnamt) AS total
FROM ledger
WHERE dot >= TIMESTAMP '2024-01-01 00:00:00' AND dot < TIMESTAMP '2024-02-01 00:00:00'
GROUP BY 1, 2""")


VIEW_NAMES = {
    "AccountDetails": account_details,
    "AccountTransactionSummary": account_txn_summary,
    "BranchProductBalance": branch_product_balance,
    "CustomerAccountCount": customer_account_count,
}


def register_views(bank, as_of) -> list[str]:
    """Publish the views as temporary views for SQL users; returns their names."""
    for name, fn in VIEW_NAMES.items():
        fn(bank).createOrReplaceTempView(name)
    month_type_account_totals(bank, as_of).createOrReplaceTempView("TransactionTypeAccountSummary")
    return [*VIEW_NAMES, "TransactionTypeAccountSummary"]


__all__ = [
    "account_details",
    "account_txn_summary",
    "branch_product_balance",
    "customer_account_count",
    "month_type_account_totals",
    "register_views",
]
