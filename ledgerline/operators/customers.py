"""Customers: the holders of accounts.

The bank stores no customer table.  A customer is a holder name, compared ignoring case and trailing
blanks, over all accounts of the account master; an account without a name has no customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import code
from ledgerline.functions.codes import text_key
from ledgerline.operators.base import account_master, ledger
from ledgerline.operators.oracle_sql import with_base
from ledgerline.schema import OPEN, TOTAL


def customer_links(bank) -> DataFrame:
    """The customer ``name`` of every named account."""
    return account_master(bank, ["acid", "name"]).filter(F.col("name").isNotNull()).select(
        "acid", text_key("name").alias("name")
    )


def customers(bank) -> DataFrame:
    """One row per customer: its accounts, products, branches, balances and activity.

    Transactions are counted per account before they meet the accounts, so a busy account or a
    customer with many accounts brings one row per account to the join."""
    activity = ledger(bank, ["acid", "dot"], F.col("acid").isNotNull()).groupBy("acid").agg(
        F.count(F.lit(1)).alias("_txns"), F.max("dot").alias("_last")
    )
    named = account_master(bank, ["acid", "name", "status", "pid", "brid", "cbal", "ubal"]).filter(
        F.col("name").isNotNull()
    )
    return named.join(activity, "acid", "left").groupBy(text_key("name").alias("name")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(code("status") == OPEN).alias("open_accounts"),
        F.count_distinct(code("pid")).alias("products"),
        F.count_distinct(code("brid")).alias("branches"),
        F.sum("cbal").cast(TOTAL).alias("cbal"),
        F.sum("ubal").cast(TOTAL).alias("ubal"),
        F.coalesce(F.sum("_txns"), F.lit(0)).alias("txn_count"),
        F.max("_last").alias("last_dot"),
    )


CUSTOMERS_SQL = with_base("""
, held AS (SELECT *, upper(rtrim(name)) AS holder FROM master WHERE name IS NOT NULL),
activity AS (SELECT h.holder, count(l.tno) AS txns, max(l.dot) AS last_dot
             FROM held h LEFT JOIN ledger l ON l.acid = h.acid GROUP BY 1)
SELECT h.holder AS name, count(*) AS accounts, count(*) FILTER (upper(rtrim(status)) = 'O') AS open_accounts,
       count(DISTINCT upper(rtrim(pid))) AS products, count(DISTINCT upper(rtrim(brid))) AS branches,
       sum(cbal) AS cbal, sum(ubal) AS ubal, any_value(a.txns) AS txn_count, any_value(a.last_dot) AS last_dot
FROM held h JOIN activity a ON a.holder = h.holder GROUP BY 1""")
