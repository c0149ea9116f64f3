"""The bank's analytical questions as parameterised DataFrame queries.

Conventions shared by all questions:

* "last N days" means ``dot >= as_of - N days`` keeping the time of day, with no upper bound, so
  future-dated rows count; "last month" is one calendar month back, month-end clamped;
* "today" and "previous month" are calendar periods around ``as_of``;
* codes compare trimmed and upper-cased; holders are names compared case-blind;
* top-1 ties go to the smallest key.

Transaction rows are always filtered and projected before the ledger de-duplication, and aggregated
per account before they are joined to the master, so the big shuffles carry few columns and heavy
accounts are absorbed by partial aggregation.  Dimension tables (branches, regions, products,
users) are left to Spark's size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    add_months,
    code,
    days_before,
    month_distance,
    month_start,
    next_day,
)
from ledgerline.functions.codes import text_key
from ledgerline.functions.dates import day_start, in_period, month_index
from ledgerline.functions.money import exact_ratio, round_half_up
from ledgerline.operators.base import account_master, ledger, per_row
from ledgerline.operators.oracle_sql import half_up_div, with_base
from ledgerline.schema import (
    CASH_DEPOSIT,
    CASH_WITHDRAWAL,
    CHEQUE_DEPOSIT,
    OPEN,
    TOTAL,
    TXN_COLUMNS,
    TXN_TYPES,
)

AS_OF_SQL = "TIMESTAMP '2024-01-31 18:00:00'"


def _normalised_txn(df: DataFrame) -> DataFrame:
    return df.withColumn("brid", code("brid")).withColumn("txntype", code("txntype"))


def _holder_cols(m: DataFrame) -> list:
    return ["acid", "name", "address", code("brid").alias("brid"), "cbal"]


# --- q01 -------------------------------------------------------------------------------------------

def branch_previous_month(bank, brid: str, as_of) -> DataFrame:
    """All transactions made at branch ``brid`` during the calendar month before ``as_of``."""
    end = month_start(as_of)
    start = add_months(end, -1)
    rows = ledger(
        bank,
        TXN_COLUMNS,
        in_period(bank, start, end) & (code("brid") == code(F.lit(brid))),
    )
    return _normalised_txn(rows)


BRANCH_PREVIOUS_MONTH_SQL = with_base("""
SELECT tno, dot, acid, upper(rtrim(brid)) AS brid, upper(rtrim(txntype)) AS txntype,
       chqno, chqdate, txnamt, uid
FROM ledger
WHERE dot >= TIMESTAMP '2023-12-01 00:00:00' AND dot < TIMESTAMP '2024-01-01 00:00:00'
  AND upper(rtrim(brid)) = 'BR1'""")


# --- q02, q03 --------------------------------------------------------------------------------------

def _branch_totals(bank, txntype: str, since) -> DataFrame:
    rows = ledger(
        bank, ["brid", "txnamt"], in_period(bank, since) & (code("txntype") == txntype)
    )
    return rows.groupBy(code("brid").alias("brid")).agg(F.sum("txnamt").cast(TOTAL).alias("total"))


def recent_deposits(bank, as_of, days: int = 5) -> DataFrame:
    """Branch-wise total cash deposits over the last ``days`` days."""
    return _branch_totals(bank, CASH_DEPOSIT, days_before(as_of, days))


RECENT_DEPOSITS_SQL = with_base(f"""
SELECT upper(rtrim(brid)) AS brid, sum(txnamt) AS total
FROM ledger
WHERE upper(rtrim(txntype)) = 'CD' AND dot >= {AS_OF_SQL} - INTERVAL 5 DAY
GROUP BY 1""")


def heavy_withdrawals(bank, as_of, threshold: int = 100000, months: int = 1) -> DataFrame:
    """Branches whose cash withdrawals over the last month total more than ``threshold``."""
    totals = _branch_totals(bank, CASH_WITHDRAWAL, add_months(as_of, -months))
    return totals.filter(F.col("total") > F.lit(threshold))


HEAVY_WITHDRAWALS_SQL = with_base(f"""
SELECT upper(rtrim(brid)) AS brid, sum(txnamt) AS total
FROM ledger
WHERE upper(rtrim(txntype)) = 'CW' AND dot >= {AS_OF_SQL} - INTERVAL 1 MONTH
GROUP BY 1 HAVING sum(txnamt) > 100000""")


# --- q04, q05 --------------------------------------------------------------------------------------

def _with_branch_names(bank, df: DataFrame, branch_names: bool) -> DataFrame:
    if not branch_names:
        return df
    names = bank.branches.select(code("brid").alias("brid"), "brname")
    return df.join(names, "brid", "left")


def extreme_balances(bank, branch_names: bool = False) -> DataFrame:
    """Holders of the accounts with the highest and the lowest cleared balance, ties kept.

    The two extremes come from one global aggregate (a single row) and are matched back with an
    equi-join, so no account is compared with more than two values."""
    m = account_master(bank, ["acid", "name", "address", "brid", "cbal"])
    ext = m.agg(F.max("cbal").alias("hi"), F.min("cbal").alias("lo"))
    values = ext.select(F.explode(F.array("hi", "lo")).alias("cbal")).filter(
        F.col("cbal").isNotNull()
    ).distinct()
    out = m.join(values, "cbal", "left_semi").select(*_holder_cols(m))
    return _with_branch_names(bank, out, branch_names)


EXTREME_BALANCES_SQL = with_base("""
SELECT acid, name, address, upper(rtrim(brid)) AS brid, cbal FROM master
WHERE cbal = (SELECT max(cbal) FROM master) OR cbal = (SELECT min(cbal) FROM master)""")


def second_extremes(bank, n: int = 2, branch_names: bool = False) -> DataFrame:
    """Holders whose cleared balance equals that of the ``n``-th row from the top (side HIGH) and
    from the bottom (side LOW); ties at the top count as rows."""
    m = account_master(bank, ["acid", "name", "address", "brid", "cbal"])
    balances = m.select("cbal").filter(F.col("cbal").isNotNull())

    def nth(order, side: str, pick) -> DataFrame:
        top = balances.orderBy(order).limit(n)  # distributed top-n, n rows reach one task
        return top.agg(pick("cbal").alias("cbal"), F.count(F.lit(1)).alias("k")).filter(
            F.col("k") == n
        ).select(F.lit(side).alias("side"), "cbal")

    values = nth(F.desc("cbal"), "HIGH", F.min).unionByName(nth(F.asc("cbal"), "LOW", F.max))
    out = m.join(values, "cbal", "inner").select("side", *_holder_cols(m))
    return _with_branch_names(bank, out, branch_names)


SECOND_EXTREMES_SQL = with_base("""
, hi AS (SELECT cbal FROM master WHERE cbal IS NOT NULL ORDER BY cbal DESC LIMIT 1 OFFSET 1),
lo AS (SELECT cbal FROM master WHERE cbal IS NOT NULL ORDER BY cbal ASC LIMIT 1 OFFSET 1)
SELECT 'HIGH' AS side, acid, name, address, upper(rtrim(brid)) AS brid, cbal
FROM master WHERE cbal IN (SELECT cbal FROM hi)
UNION ALL
SELECT 'LOW' AS side, acid, name, address, upper(rtrim(brid)) AS brid, cbal
FROM master WHERE cbal IN (SELECT cbal FROM lo)""")


# --- q06 -------------------------------------------------------------------------------------------

def _branch_accounts(bank) -> DataFrame:
    m = account_master(bank, ["acid", "name", "address", "brid", "cbal"])
    return m.withColumn("brid", code("brid")).filter(F.col("brid").isNotNull())


def _second_values(accts: DataFrame) -> DataFrame:
    """Per branch, the second-largest distinct non-null cbal (two per-branch aggregates, so a very
    large branch is reduced map-side instead of being sorted in one task)."""
    top = accts.groupBy("brid").agg(F.max("cbal").alias("_top"))
    return (
        accts.join(top, "brid")
        .filter(F.col("cbal") < F.col("_top"))
        .groupBy("brid")
        .agg(F.max("cbal").alias("cbal"))
    )


def branch_second_value(bank) -> DataFrame:
    """Per branch, every account at the branch's second-highest distinct cleared balance."""
    accts = _branch_accounts(bank)
    return accts.join(_second_values(accts), ["brid", "cbal"], "left_semi").select(
        "acid", "name", "address", "brid", "cbal"
    )


BRANCH_SECOND_VALUE_SQL = with_base("""
, b AS (SELECT acid, name, address, upper(rtrim(brid)) AS brid, cbal FROM master
        WHERE brid IS NOT NULL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY brid ORDER BY cbal DESC) AS dr
      FROM b WHERE cbal IS NOT NULL)
SELECT acid, name, address, brid, cbal FROM r WHERE dr = 2""")


def branch_second_row(bank) -> DataFrame:
    """Per branch, the account in second place by cleared balance (descending), ties by acid.

    ``row_number() = 2`` lets Spark insert a per-partition top-2 limit before the shuffle, so each
    branch sends at most two rows per map task."""
    accts = _branch_accounts(bank).filter(F.col("cbal").isNotNull())
    w = Window.partitionBy("brid").orderBy(F.desc("cbal"), F.asc("acid"))
    return (
        accts.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 2)
        .select("brid", "acid", "name", "address", "cbal")
    )


BRANCH_SECOND_ROW_SQL = with_base("""
, r AS (SELECT upper(rtrim(brid)) AS brid, acid, name, address, cbal,
               row_number() OVER (PARTITION BY upper(rtrim(brid)) ORDER BY cbal DESC, acid) AS rn
        FROM master WHERE brid IS NOT NULL AND cbal IS NOT NULL)
SELECT brid, acid, name, address, cbal FROM r WHERE rn = 2""")


def top_branch_second_value(bank) -> DataFrame:
    """Holders at the second-highest cleared balance of the branch(es) holding the bank's highest."""
    accts = _branch_accounts(bank)
    top = accts.agg(F.max("cbal").alias("cbal"))
    chosen = accts.join(top, "cbal", "left_semi").select("brid").distinct()
    mine = accts.join(chosen, "brid", "left_semi")
    return mine.join(_second_values(mine), ["brid", "cbal"], "left_semi").select(
        "acid", "name", "address", "brid", "cbal"
    )


TOP_BRANCH_SECOND_VALUE_SQL = with_base("""
, b AS (SELECT acid, name, address, upper(rtrim(brid)) AS brid, cbal FROM master
        WHERE brid IS NOT NULL),
chosen AS (SELECT DISTINCT brid FROM b WHERE cbal = (SELECT max(cbal) FROM b)),
r AS (SELECT *, dense_rank() OVER (PARTITION BY brid ORDER BY cbal DESC) AS dr
      FROM b WHERE cbal IS NOT NULL AND brid IN (SELECT brid FROM chosen))
SELECT acid, name, address, brid, cbal FROM r WHERE dr = 2""")


# --- q07 -------------------------------------------------------------------------------------------

def _today(bank, as_of):
    return in_period(bank, day_start(as_of), next_day(as_of))


def today_totals(bank, as_of) -> DataFrame:
    """Type-wise, branch-wise total amount for the calendar day of ``as_of``."""
    rows = ledger(bank, ["txntype", "brid", "txnamt"], _today(bank, as_of))
    return rows.groupBy(code("txntype").alias("txntype"), code("brid").alias("brid")).agg(
        F.sum("txnamt").cast(TOTAL).alias("total")
    )


TODAY_SQL = "dot >= TIMESTAMP '2024-01-31 00:00:00' AND dot < TIMESTAMP '2024-02-01 00:00:00'"

TODAY_TOTALS_SQL = with_base(f"""
SELECT upper(rtrim(txntype)) AS txntype, upper(rtrim(brid)) AS brid, sum(txnamt) AS total
FROM ledger WHERE {TODAY_SQL} GROUP BY 1, 2""")


# --- q08 -------------------------------------------------------------------------------------------

def old_non_deposits(bank, as_of, days: int = 15) -> DataFrame:
    """Holders with any non-cash-deposit transaction older than ``days`` days, with its type.

    Only distinct (account, type) pairs matter, and copies produce the same pairs, so the raw
    table is reduced to pairs without the per-tno de-duplication."""
    t = code("txntype")
    pairs = (
        bank.txns.filter(in_period(bank, hi=days_before(as_of, days)) & t.isNotNull() & (t != CASH_DEPOSIT))
        .select("acid", t.alias("txntype"))
        .distinct()
    )
    m = account_master(bank, ["acid", "name", "address"])
    return (
        m.join(pairs, "acid")
        .select(text_key("name").alias("name"), text_key("address").alias("address"), "txntype")
        .distinct()
    )


OLD_NON_DEPOSITS_SQL = with_base(f"""
SELECT DISTINCT upper(rtrim(m.name)) AS name, upper(rtrim(m.address)) AS address,
       upper(rtrim(l.txntype)) AS txntype
FROM master m JOIN ledger l ON l.acid = m.acid
WHERE l.txntype IS NOT NULL AND upper(rtrim(l.txntype)) <> 'CD'
  AND l.dot < {AS_OF_SQL} - INTERVAL 15 DAY""")


def _recent_accounts(bank, txntype: str, since) -> DataFrame:
    """Distinct non-null acids with a ``txntype`` row since ``since`` (existence only)."""
    return (
        bank.txns.filter(in_period(bank, since) & (code("txntype") == txntype) & F.col("acid").isNotNull())
        .select("acid")
        .distinct()
    )


def no_recent_deposits(bank, as_of, days: int = 15) -> DataFrame:
    """Accounts with not a single cash deposit during the last ``days`` days."""
    m = account_master(bank, ["acid", "name", "address"])
    return m.join(_recent_accounts(bank, CASH_DEPOSIT, days_before(as_of, days)), "acid", "left_anti")


NO_RECENT_DEPOSITS_SQL = with_base(f"""
SELECT acid, name, address FROM master m
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.acid = m.acid AND upper(rtrim(l.txntype)) = 'CD'
                  AND l.dot >= {AS_OF_SQL} - INTERVAL 15 DAY)""")


# --- q09, q10, q11 ---------------------------------------------------------------------------------

def _products(bank) -> DataFrame:
    return bank.products.select(code("pid").alias("pid"), "pname")


def top_product(bank) -> DataFrame:
    """The product with the most accounts (ties: smallest pid)."""
    counts = account_master(bank, ["pid"]).groupBy(code("pid").alias("pid")).agg(
        F.count(F.lit(1)).alias("accounts")
    )
    known = counts.join(_products(bank).select("pid"), "pid", "left_semi")
    return known.orderBy(F.desc("accounts"), F.asc("pid")).limit(1)


TOP_PRODUCT_SQL = with_base("""
SELECT upper(rtrim(m.pid)) AS pid, count(*) AS accounts
FROM master m JOIN products p ON upper(rtrim(p.pid)) = upper(rtrim(m.pid))
GROUP BY 1 ORDER BY accounts DESC, pid LIMIT 1""")


def _product_month_counts(bank, where) -> DataFrame:
    """Transactions per (product, calendar month) through the account's product; the ledger is
    counted per (account, month) first so the join moves one row per account-month."""
    per_acct = (
        ledger(bank, ["acid", "dot"], where)
        .groupBy("acid", month_index("dot").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    acct_pid = account_master(bank, ["acid", "pid"]).select("acid", code("pid").alias("pid"))
    return (
        per_acct.join(acct_pid, "acid")
        .join(_products(bank), "pid")
        .groupBy("pid", "pname", "m")
        .agg(F.sum("n").alias("n"))
    )


def busiest_product(bank, as_of, months: int = 6) -> DataFrame:
    """The product with the highest average monthly number of transactions over the last
    ``months`` months; empty months are ignored and the mean is truncated to an integer."""
    monthly = _product_month_counts(bank, in_period(bank, add_months(as_of, -months)))
    avg = monthly.groupBy("pid", "pname").agg(
        (F.sum("n") / F.count(F.lit(1))).cast("long").alias("avg_txns")
    )
    return avg.orderBy(F.desc("avg_txns"), F.asc("pid")).limit(1)


BUSIEST_PRODUCT_SQL = with_base(f"""
, monthly AS (
  SELECT upper(rtrim(p.pid)) AS pid, p.pname, date_trunc('month', l.dot) AS mon, count(*) AS n
  FROM ledger l JOIN master m ON l.acid = m.acid
  JOIN products p ON upper(rtrim(p.pid)) = upper(rtrim(m.pid))
  WHERE l.dot >= {AS_OF_SQL} - INTERVAL 6 MONTH
  GROUP BY 1, 2, 3)
SELECT pid, pname, sum(n) // count(*) AS avg_txns FROM monthly
GROUP BY pid, pname ORDER BY avg_txns DESC, pid LIMIT 1""")


def any_rising_month(bank) -> DataFrame:
    """Products with any month whose count exceeds the previous active month's (the first month is
    compared with zero, so every active product qualifies).  The window runs over the small
    product-month table."""
    monthly = _product_month_counts(bank, F.col("dot").isNotNull())
    w = Window.partitionBy("pid").orderBy("m")
    rising = monthly.withColumn("_prev", F.coalesce(F.lag("n").over(w), F.lit(0))).filter(
        F.col("n") > F.col("_prev")
    )
    return rising.select("pid", "pname").distinct()


ANY_RISING_MONTH_SQL = with_base("""
, monthly AS (
  SELECT upper(rtrim(p.pid)) AS pid, p.pname, date_trunc('month', l.dot) AS mon, count(*) AS n
  FROM ledger l JOIN master m ON l.acid = m.acid
  JOIN products p ON upper(rtrim(p.pid)) = upper(rtrim(m.pid))
  WHERE l.dot IS NOT NULL GROUP BY 1, 2, 3),
lagged AS (SELECT *, coalesce(lag(n) OVER (PARTITION BY pid ORDER BY mon), 0) AS prev FROM monthly)
SELECT DISTINCT pid, pname FROM lagged WHERE n > prev""")


def rising_trend(bank, as_of) -> DataFrame:
    """Products whose monthly transaction counts have a positive least-squares slope over the
    calendar months from the earliest transaction to ``as_of``'s month, empty months counting 0.

    With x = month number and y = count, empty months add nothing to sum(y) or sum(x*y), so only
    active months are aggregated; sum(x) and sum(x^2) over all K months come in closed form."""
    kept = in_period(bank, hi=as_of, hi_inclusive=True)
    monthly = _product_month_counts(bank, kept)
    first = bank.txns.filter(kept).agg(F.min(month_index("dot")).alias("m0"))  # copies cannot move a minimum
    m0 = first.scalar()
    last = month_index(as_of)
    per_product = monthly.groupBy("pid").agg(
        F.sum("n").alias("sy"), F.sum(F.col("n") * F.col("m")).alias("smy")
    )
    p = _products(bank).join(per_product, "pid", "left")
    k = (last - m0 + 1).cast("double")
    sx = k * (k - 1) / 2
    sxx = (k - 1) * k * (2 * k - 1) / 6
    sy = F.coalesce(F.col("sy"), F.lit(0)).cast("double")
    sxy = (F.coalesce(F.col("smy"), F.lit(0)) - m0 * F.coalesce(F.col("sy"), F.lit(0))).cast("double")
    slope = (k * sxy - sx * sy) / F.nullif(k * sxx - sx * sx, F.lit(0.0))  # one month has no slope
    return p.select("pid", "pname", slope.alias("slope")).filter(F.col("slope") > 0)


RISING_TREND_SQL = with_base(f"""
, kept AS (SELECT * FROM ledger WHERE dot IS NOT NULL AND dot <= {AS_OF_SQL}),
months AS (
  SELECT (year(mon) - year((SELECT min(dot) FROM kept))) * 12
         + month(mon) - month((SELECT min(dot) FROM kept)) AS x, mon
  FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(dot) FROM kept)),
                                      date_trunc('month', {AS_OF_SQL}), INTERVAL 1 MONTH)) AS mon)),
counts AS (
  SELECT upper(rtrim(m.pid)) AS pid, date_trunc('month', k.dot) AS mon, count(*) AS n
  FROM kept k JOIN master m ON k.acid = m.acid GROUP BY 1, 2),
grid AS (
  SELECT upper(rtrim(p.pid)) AS pid, p.pname, mo.x, coalesce(c.n, 0) AS y
  FROM products p CROSS JOIN months mo
  LEFT JOIN counts c ON c.pid = upper(rtrim(p.pid)) AND c.mon = mo.mon)
SELECT pid, pname, regr_slope(y, x) AS slope FROM grid
GROUP BY pid, pname HAVING regr_slope(y, x) > 0""")


# --- q12, q13, q14, q15 ----------------------------------------------------------------------------

def holder_activity(bank, start, end) -> DataFrame:
    """Transactions per holder with ``start <= date(dot) <= end``."""
    rows = ledger(
        bank, ["acid"], in_period(bank, day_start(start), next_day(end))
    )
    per_acct = rows.groupBy("acid").agg(F.count(F.lit(1)).alias("n"))
    m = account_master(bank, ["acid", "name"])
    return (
        m.join(per_acct, "acid")
        .groupBy(text_key("name").alias("name"))
        .agg(F.sum("n").cast("long").alias("txn_count"))
    )


HOLDER_ACTIVITY_SQL = with_base("""
SELECT upper(rtrim(m.name)) AS name, count(*) AS txn_count
FROM ledger l JOIN master m ON l.acid = m.acid
WHERE CAST(l.dot AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY 1""")


def repeat_withdrawals(bank, as_of, days: int = 20) -> DataFrame:
    """Account-days with more than one cash withdrawal in the last ``days`` days, with the day's
    total (the day itself is not output)."""
    rows = ledger(
        bank,
        ["acid", "dot", "txnamt"],
        in_period(bank, days_before(as_of, days)) & (code("txntype") == CASH_WITHDRAWAL),
    )
    per_day = (
        rows.groupBy("acid", F.col("dot").cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("txnamt").alias("total"))
        .filter(F.col("n") > 1)
    )
    m = account_master(bank, ["acid", "name"])
    return m.join(per_day, "acid").select("name", "acid", F.col("total").cast(TOTAL).alias("total"))


REPEAT_WITHDRAWALS_SQL = with_base(f"""
SELECT m.name, m.acid, sum(l.txnamt) AS total
FROM ledger l JOIN master m ON l.acid = m.acid
WHERE upper(rtrim(l.txntype)) = 'CW' AND l.dot >= {AS_OF_SQL} - INTERVAL 20 DAY
GROUP BY m.name, m.acid, CAST(l.dot AS DATE) HAVING count(*) > 1""")


def all_txn_types(bank, as_of, days: int = 10) -> DataFrame:
    """Accounts that used every transaction type seen bank-wide in the last ``days`` days, with the
    total amount of all their rows in that window."""
    t = code("txntype")
    rows = ledger(bank, ["acid", "txntype", "txnamt"], in_period(bank, days_before(as_of, days)))
    valid = F.when(t.isin(*TXN_TYPES), t)
    seen = rows.agg(F.count_distinct(valid).alias("types")).scalar()
    per_acct = (
        rows.filter(F.col("acid").isNotNull())
        .groupBy("acid")
        .agg(F.count_distinct(valid).alias("types"), F.sum("txnamt").alias("total"))
        .filter((F.col("types") == seen) & (F.col("types") > 0))
    )
    m = account_master(bank, ["acid", "name"])
    return m.join(per_acct, "acid").select("name", "acid", F.col("total").cast(TOTAL).alias("total"))


ALL_TXN_TYPES_SQL = with_base(f"""
, win AS (SELECT * FROM ledger WHERE dot >= {AS_OF_SQL} - INTERVAL 10 DAY),
t AS (SELECT count(DISTINCT upper(rtrim(txntype))) AS n FROM win
      WHERE upper(rtrim(txntype)) IN ('CW', 'CD', 'CQD'))
SELECT m.name, m.acid, sum(w.txnamt) AS total
FROM win w JOIN master m ON w.acid = m.acid
GROUP BY m.name, m.acid
HAVING count(DISTINCT CASE WHEN upper(rtrim(w.txntype)) IN ('CW', 'CD', 'CQD')
                           THEN upper(rtrim(w.txntype)) END) = (SELECT n FROM t)
   AND (SELECT n FROM t) > 0""")


def manager_txns(bank, as_of, desgn: str = "Manager") -> DataFrame:
    """Number of today's transactions entered by users with designation ``desgn``."""
    staff = bank.users.filter(code("desgn") == code(F.lit(desgn))).select("uid")
    rows = ledger(bank, ["uid"], _today(bank, as_of))
    return rows.join(staff, "uid", "left_semi").agg(F.count(F.lit(1)).alias("txn_count"))


MANAGER_TXNS_SQL = with_base(f"""
SELECT count(*) AS txn_count FROM ledger
WHERE {TODAY_SQL}
  AND uid IN (SELECT uid FROM users WHERE upper(rtrim(desgn)) = 'MANAGER')""")


# --- q16, q17 --------------------------------------------------------------------------------------

def _home_branch_counts(bank, as_of, days: int) -> DataFrame:
    rows = ledger(bank, ["acid"], in_period(bank, days_before(as_of, days)))
    per_acct = rows.groupBy("acid").agg(F.count(F.lit(1)).alias("n"))
    m = account_master(bank, ["acid", "brid"]).select("acid", code("brid").alias("brid"))
    branches = bank.branches.select(code("brid").alias("brid"), "rid")
    return (
        per_acct.join(m, "acid")
        .groupBy("brid")
        .agg(F.sum("n").alias("n"))
        .join(branches, "brid")
        .join(bank.regions.select("rid", "rname"), "rid")
        .select("rname", "brid", F.col("n").cast("long").alias("txn_count"))
    )


def busy_branches(bank, as_of, days: int = 3, threshold: int = 100) -> DataFrame:
    """Region and home branch where accounts of the branch made more than ``threshold``
    transactions in the last ``days`` days."""
    return _home_branch_counts(bank, as_of, days).filter(F.col("txn_count") > threshold)


_HOME_COUNTS_SQL = f"""
, counts AS (
  SELECT r.rname, upper(rtrim(m.brid)) AS brid, count(*) AS txn_count
  FROM ledger l JOIN master m ON l.acid = m.acid
  JOIN branches b ON upper(rtrim(b.brid)) = upper(rtrim(m.brid))
  JOIN regions r ON r.rid = b.rid
  WHERE l.dot >= {AS_OF_SQL} - INTERVAL 3 DAY
  GROUP BY 1, 2)"""

BUSY_BRANCHES_SQL = with_base(_HOME_COUNTS_SQL + """
SELECT * FROM counts WHERE txn_count > 100""")


def busy_regions(bank, as_of, days: int = 3, threshold: int = 100) -> DataFrame:
    """Region-wise, home-branch-wise counts for regions whose total exceeds ``threshold``."""
    counts = _home_branch_counts(bank, as_of, days)
    region_total = counts.groupBy("rname").agg(F.sum("txn_count").alias("_total")).filter(
        F.col("_total") > threshold
    )
    return counts.join(region_total.select("rname"), "rname", "left_semi")


BUSY_REGIONS_SQL = with_base(_HOME_COUNTS_SQL + """
SELECT * FROM counts WHERE rname IN (
  SELECT rname FROM counts GROUP BY rname HAVING sum(txn_count) > 100)""")


def all_products_holders(bank) -> DataFrame:
    """Holders with an account in every product the bank offers (relational division)."""
    offered = bank.products.select(code("pid").alias("pid")).distinct()
    held = (
        account_master(bank, ["name", "pid"])
        .filter(F.col("name").isNotNull())
        .select(text_key("name").alias("name"), code("pid").alias("pid"))
        .join(offered, "pid", "left_semi")
        .distinct()
    )
    need = offered.agg(F.count(F.lit(1))).scalar()
    return held.groupBy("name").agg(F.count(F.lit(1)).alias("_k")).filter(
        F.col("_k") == need
    ).select("name")


ALL_PRODUCTS_SQL = with_base("""
, offered AS (SELECT DISTINCT upper(rtrim(pid)) AS pid FROM products)
SELECT upper(rtrim(name)) AS name FROM master
WHERE name IS NOT NULL AND upper(rtrim(pid)) IN (SELECT pid FROM offered)
GROUP BY 1 HAVING count(DISTINCT upper(rtrim(pid))) = (SELECT count(*) FROM offered)""")


# --- q18 -------------------------------------------------------------------------------------------

def aged_accounts(bank, as_of, months: int = 12) -> DataFrame:
    """Accounts opened ``months`` or more calendar-month boundaries before ``as_of``."""
    m = account_master(bank, ["acid", "name", "address", "brid", "pid", "doo"])
    return m.filter(
        F.col("doo").isNotNull() & (month_distance("doo", as_of) >= months)
    ).select("acid", "name", "address", code("brid").alias("brid"), code("pid").alias("pid"))


AGED_ACCOUNTS_SQL = with_base("""
SELECT acid, name, address, upper(rtrim(brid)) AS brid, upper(rtrim(pid)) AS pid FROM master
WHERE doo IS NOT NULL AND (2024 - year(doo)) * 12 + 1 - month(doo) >= 12""")


def soon_inactive(bank, as_of, months: int = 12) -> DataFrame:
    """Open accounts whose last activity (latest transaction up to ``as_of``, else the opening
    date) lies exactly ``months - 1`` month boundaries back, so they reach ``months`` idle months
    next month."""
    last = (
        bank.txns.filter(in_period(bank, hi=as_of, hi_inclusive=True))
        .groupBy("acid")
        .agg(F.max("dot").alias("_last"))
    )
    m = account_master(bank, ["acid", "name", "address", "brid", "pid", "doo", "status"]).filter(
        code("status") == OPEN
    )
    out = m.join(last, "acid", "left").withColumn(
        "last_active", F.coalesce(F.col("_last"), F.col("doo"))
    )
    return out.filter(
        F.col("last_active").isNotNull()
        & (month_distance("last_active", as_of) == months - 1)
    ).select(
        "acid", "name", "address", code("brid").alias("brid"), code("pid").alias("pid"), "last_active"
    )


SOON_INACTIVE_SQL = with_base(f"""
, last AS (SELECT acid, max(dot) AS d FROM ledger WHERE dot <= {AS_OF_SQL} GROUP BY acid),
x AS (SELECT m.*, coalesce(last.d, m.doo) AS last_active FROM master m
      LEFT JOIN last ON last.acid = m.acid WHERE upper(rtrim(m.status)) = 'O')
SELECT acid, name, address, upper(rtrim(brid)) AS brid, upper(rtrim(pid)) AS pid, last_active
FROM x WHERE last_active IS NOT NULL
  AND (2024 - year(last_active)) * 12 + 1 - month(last_active) = 11""")


# --- q19, q20 --------------------------------------------------------------------------------------

def top_user_today(bank, as_of) -> DataFrame:
    """The user who entered the most transactions on ``as_of``'s date (ties: smallest uid)."""
    rows = ledger(bank, ["uid"], _today(bank, as_of) & F.col("uid").isNotNull())
    counts = rows.groupBy("uid").agg(F.count(F.lit(1)).alias("txn_count"))
    return counts.orderBy(F.desc("txn_count"), F.asc("uid")).limit(1)


TOP_USER_TODAY_SQL = with_base(f"""
SELECT uid, count(*) AS txn_count FROM ledger
WHERE {TODAY_SQL} AND uid IS NOT NULL
GROUP BY uid ORDER BY txn_count DESC, uid LIMIT 1""")


def _branch_days(bank, brid: str, as_of, extra=None) -> DataFrame:
    cond = in_period(bank, add_months(as_of, -1)) & (code("brid") == code(F.lit(brid)))
    if extra is not None:
        cond = cond & extra
    return ledger(bank, ["dot", "txnamt"], cond).withColumn("day", F.col("dot").cast("date"))


def heaviest_day_count(bank, brid: str, as_of) -> DataFrame:
    """For branch ``brid``, the day with the most transactions in the last month."""
    counts = _branch_days(bank, brid, as_of).groupBy("day").agg(F.count(F.lit(1)).alias("txn_count"))
    return counts.orderBy(F.desc("txn_count"), F.asc("day")).limit(1)


HEAVIEST_DAY_COUNT_SQL = with_base(f"""
SELECT CAST(dot AS DATE) AS day, count(*) AS txn_count FROM ledger
WHERE upper(rtrim(brid)) = 'BR1' AND dot >= {AS_OF_SQL} - INTERVAL 1 MONTH
GROUP BY 1 ORDER BY txn_count DESC, day LIMIT 1""")


def heaviest_day_value(bank, brid: str, as_of) -> DataFrame:
    """For branch ``brid``, the day with the largest cash-deposit value in the last month."""
    days = _branch_days(bank, brid, as_of, code("txntype") == CASH_DEPOSIT)
    totals = days.groupBy("day").agg(F.sum("txnamt").cast(TOTAL).alias("total")).filter(
        F.col("total").isNotNull()
    )
    return totals.orderBy(F.desc("total"), F.asc("day")).limit(1)


HEAVIEST_DAY_VALUE_SQL = with_base(f"""
SELECT CAST(dot AS DATE) AS day, sum(txnamt) AS total FROM ledger
WHERE upper(rtrim(brid)) = 'BR1' AND upper(rtrim(txntype)) = 'CD'
  AND dot >= {AS_OF_SQL} - INTERVAL 1 MONTH
GROUP BY 1 HAVING sum(txnamt) IS NOT NULL ORDER BY total DESC, day LIMIT 1""")


# --- q21, q22, q23 ---------------------------------------------------------------------------------

def no_recent_cheques(bank, as_of, days: int = 15) -> DataFrame:
    """Accounts that have not deposited a cheque during the last ``days`` days."""
    m = account_master(bank, ["acid", "name"])
    recent = _recent_accounts(bank, CHEQUE_DEPOSIT, days_before(as_of, days))
    return m.join(recent, "acid", "left_anti").select("name", "acid")


NO_RECENT_CHEQUES_SQL = with_base(f"""
SELECT name, acid FROM master m
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.acid = m.acid AND upper(rtrim(l.txntype)) = 'CQD'
                  AND l.dot >= {AS_OF_SQL} - INTERVAL 15 DAY)""")


def _away(bank, same_region: bool) -> DataFrame:
    branches = bank.branches.select(code("brid").alias("b"), "rid")
    home = branches.select(F.col("b").alias("home_brid"), F.col("rid").alias("home_rid"))
    here = branches.select(F.col("b").alias("brid"), F.col("rid").alias("txn_rid"))
    m = account_master(bank, ["acid", "brid", "name"]).select(
        "acid", code("brid").alias("home_brid"), "name"
    )
    # Copies are identical rows and every step is row-wise, so the per-tno de-duplication runs
    # last, over the few qualifying rows instead of the whole ledger.
    rows = _normalised_txn(
        bank.txns.filter(F.col("acid").isNotNull() & F.col("brid").isNotNull()).select(*TXN_COLUMNS)
    )
    joined = (
        rows.join(per_row(m), "acid")
        .filter(F.col("brid") != F.col("home_brid"))
        .join(here, "brid")
        .join(home, "home_brid")
    )
    region = (F.col("txn_rid") == F.col("home_rid")) if same_region else (
        F.col("txn_rid") != F.col("home_rid")
    )
    return joined.filter(region).select(*TXN_COLUMNS, "home_brid", "name").repartition("tno").distinct()


def away_same_region(bank) -> DataFrame:
    """Transactions made away from the home branch but within the home branch's region."""
    return _away(bank, True)


def away_other_region(bank) -> DataFrame:
    """Transactions made at a branch of another region than the home branch's."""
    return _away(bank, False)


_AWAY_SQL = """
SELECT l.tno, l.dot, l.acid, upper(rtrim(l.brid)) AS brid, upper(rtrim(l.txntype)) AS txntype,
       l.chqno, l.chqdate, l.txnamt, l.uid, upper(rtrim(m.brid)) AS home_brid, m.name
FROM ledger l JOIN master m ON l.acid = m.acid
JOIN branches bt ON upper(rtrim(bt.brid)) = upper(rtrim(l.brid))
JOIN branches bh ON upper(rtrim(bh.brid)) = upper(rtrim(m.brid))
WHERE upper(rtrim(l.brid)) <> upper(rtrim(m.brid)) AND bt.rid {op} bh.rid"""

AWAY_SAME_REGION_SQL = with_base(_AWAY_SQL.format(op="="))
AWAY_OTHER_REGION_SQL = with_base(_AWAY_SQL.format(op="<>"))


# --- q24 -------------------------------------------------------------------------------------------

def average_amount(bank, brid: str, day) -> DataFrame:
    """Type-wise mean amount at branch ``brid`` on ``day``, rounded half up to 4 decimals."""
    rows = ledger(
        bank,
        ["txntype", "txnamt"],
        in_period(bank, day_start(day), next_day(day)) & (code("brid") == code(F.lit(brid))),
    )
    agg = rows.groupBy(code("txntype").alias("txntype")).agg(
        F.sum("txnamt").alias("_s"), F.count("txnamt").alias("_n")
    )
    mean = F.when(F.col("_n") > 0, exact_ratio(F.col("_s"), F.col("_n")))
    return agg.select("txntype", round_half_up(mean, 4, 19).alias("avg_amount"))


AVERAGE_AMOUNT_SQL = with_base(f"""
SELECT upper(rtrim(txntype)) AS txntype,
       CAST(CASE WHEN count(txnamt) > 0 THEN {half_up_div("sum(txnamt)", "count(txnamt)", 4)} END
            AS DECIMAL(19,4)) AS avg_amount
FROM ledger
WHERE upper(rtrim(brid)) = 'BR1' AND CAST(dot AS DATE) = DATE '2024-01-15'
GROUP BY 1""")


# --- q25 -------------------------------------------------------------------------------------------

def _opened(bank) -> DataFrame:
    return account_master(bank, ["pid", "doo"]).select(
        code("pid").alias("pid"), F.year("doo").alias("year"), F.month("doo").alias("month")
    )


def accounts_by_product_month(bank) -> DataFrame:
    """Accounts opened per product, year and month."""
    return _opened(bank).groupBy("pid", "year", "month").agg(F.count(F.lit(1)).alias("accounts"))


def accounts_by_product(bank) -> DataFrame:
    """Accounts per product."""
    return _opened(bank).groupBy("pid").agg(F.count(F.lit(1)).alias("accounts"))


def accounts_by_month(bank) -> DataFrame:
    """Accounts opened per year and month."""
    return _opened(bank).groupBy("year", "month").agg(F.count(F.lit(1)).alias("accounts"))


def accounts_total(bank) -> DataFrame:
    """Total number of accounts."""
    return account_master(bank, ["acid"]).agg(F.count(F.lit(1)).alias("accounts"))


def account_counts_all_levels(bank) -> DataFrame:
    """The four account counts in one pass with GROUPING SETS; ``grouping_id`` separates a rolled-up
    level from a genuine null pid or opening date."""
    g = _opened(bank).groupingSets(
        [["pid", "year", "month"], ["pid"], ["year", "month"], []], "pid", "year", "month"
    ).agg(F.count(F.lit(1)).alias("accounts"), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, "PRODUCT_MONTH")
        .when(F.col("_gid") == 3, "PRODUCT")
        .when(F.col("_gid") == 4, "MONTH")
        .otherwise("TOTAL")
    )
    return g.select(level.alias("level"), "pid", "year", "month", "accounts")


_OPENED_SQL = """
, o AS (SELECT upper(rtrim(pid)) AS pid, CAST(year(doo) AS INTEGER) AS year,
               CAST(month(doo) AS INTEGER) AS month FROM master)"""

ACCOUNTS_BY_PRODUCT_MONTH_SQL = with_base(_OPENED_SQL + """
SELECT pid, year, month, count(*) AS accounts FROM o GROUP BY pid, year, month""")
ACCOUNTS_BY_PRODUCT_SQL = with_base(_OPENED_SQL + """
SELECT pid, count(*) AS accounts FROM o GROUP BY pid""")
ACCOUNTS_BY_MONTH_SQL = with_base(_OPENED_SQL + """
SELECT year, month, count(*) AS accounts FROM o GROUP BY year, month""")
ACCOUNTS_TOTAL_SQL = with_base("SELECT count(*) AS accounts FROM master")
ACCOUNT_COUNTS_ALL_LEVELS_SQL = with_base(_OPENED_SQL + """
SELECT 'PRODUCT_MONTH' AS level, pid, year, month, count(*) AS accounts FROM o GROUP BY pid, year, month
UNION ALL SELECT 'PRODUCT', pid, NULL, NULL, count(*) FROM o GROUP BY pid
UNION ALL SELECT 'MONTH', NULL, year, month, count(*) FROM o GROUP BY year, month
UNION ALL SELECT 'TOTAL', NULL, NULL, NULL, count(*) FROM o""")



# --- daily cash flow ------------------------------------------------------------------------------

def branch_daily_cash_flow(bank, start=None, end=None) -> DataFrame:
    """Per transacting branch and calendar day: cash deposits, cash withdrawals and cheque deposits
    (count and total each) and the net inflow, over valid ledger rows with a date and an amount.
    ``start``/``end`` optionally bound the days (inclusive)."""
    t = code("txntype")
    cond = t.isin(*TXN_TYPES) & F.col("dot").isNotNull() & F.col("txnamt").isNotNull()
    if start is not None or end is not None:
        cond = cond & in_period(
            bank, None if start is None else day_start(start), None if end is None else next_day(end)
        )
    rows = ledger(bank, ["brid", "dot", "txntype", "txnamt"], cond).withColumn("_t", code("txntype"))

    def total(kind):
        return F.sum(F.when(F.col("_t") == kind, F.col("txnamt"))).cast(TOTAL)

    def count(kind):
        return F.count(F.when(F.col("_t") == kind, True))

    flows = rows.groupBy(code("brid").alias("brid"), F.col("dot").cast("date").alias("day")).agg(
        count(CASH_DEPOSIT).alias("cd_count"), F.coalesce(total(CASH_DEPOSIT), F.lit(0)).cast(TOTAL).alias("cd_total"),
        count(CASH_WITHDRAWAL).alias("cw_count"), F.coalesce(total(CASH_WITHDRAWAL), F.lit(0)).cast(TOTAL).alias("cw_total"),
        count(CHEQUE_DEPOSIT).alias("cqd_count"), F.coalesce(total(CHEQUE_DEPOSIT), F.lit(0)).cast(TOTAL).alias("cqd_total"),
    )
    return flows.withColumn(
        "net_inflow", (F.col("cd_total") + F.col("cqd_total") - F.col("cw_total")).cast(TOTAL)
    )


BRANCH_DAILY_CASH_FLOW_SQL = with_base("""
, v AS (SELECT upper(rtrim(brid)) AS brid, CAST(dot AS DATE) AS day, upper(rtrim(txntype)) AS t, txnamt
        FROM ledger WHERE upper(rtrim(txntype)) IN ('CD', 'CW', 'CQD') AND dot IS NOT NULL
        AND txnamt IS NOT NULL)
SELECT brid, day,
       count(CASE WHEN t = 'CD' THEN 1 END) AS cd_count, coalesce(sum(CASE WHEN t = 'CD' THEN txnamt END), 0) AS cd_total,
       count(CASE WHEN t = 'CW' THEN 1 END) AS cw_count, coalesce(sum(CASE WHEN t = 'CW' THEN txnamt END), 0) AS cw_total,
       count(CASE WHEN t = 'CQD' THEN 1 END) AS cqd_count, coalesce(sum(CASE WHEN t = 'CQD' THEN txnamt END), 0) AS cqd_total,
       coalesce(sum(CASE WHEN t = 'CD' THEN txnamt END), 0) + coalesce(sum(CASE WHEN t = 'CQD' THEN txnamt END), 0)
         - coalesce(sum(CASE WHEN t = 'CW' THEN txnamt END), 0) AS net_inflow
FROM v GROUP BY brid, day""")


# --- dormant accounts -----------------------------------------------------------------------------

def dormant_accounts(bank, as_of, months: int = 12) -> DataFrame:
    """Open accounts idle for ``months`` or more calendar-month boundaries: their last activity
    (latest transaction up to ``as_of``, else the opening date) lies that far back.  These are the
    candidates for the inoperative status; ``idle_months`` says how long they have been idle."""
    last = (
        bank.txns.filter(in_period(bank, hi=as_of, hi_inclusive=True) & F.col("acid").isNotNull())
        .groupBy("acid")
        .agg(F.max("dot").alias("_last"))
    )
    m = account_master(bank, ["acid", "name", "brid", "pid", "doo", "status"]).filter(code("status") == OPEN)
    out = m.join(last, "acid", "left").withColumn("last_active", F.coalesce(F.col("_last"), F.col("doo")))
    idle = month_distance("last_active", as_of)
    return out.filter(F.col("last_active").isNotNull() & (idle >= months)).select(
        "acid", "name", code("brid").alias("brid"), code("pid").alias("pid"), "last_active",
        idle.cast("int").alias("idle_months"),
    )


DORMANT_ACCOUNTS_SQL = with_base(f"""
, last AS (SELECT acid, max(dot) AS d FROM ledger WHERE dot <= {AS_OF_SQL} GROUP BY acid),
x AS (SELECT m.*, coalesce(last.d, m.doo) AS last_active FROM master m
      LEFT JOIN last ON last.acid = m.acid WHERE upper(rtrim(m.status)) = 'O')
SELECT acid, name, upper(rtrim(brid)) AS brid, upper(rtrim(pid)) AS pid, last_active,
       CAST((2024 - year(last_active)) * 12 + 1 - month(last_active) AS INTEGER) AS idle_months
FROM x WHERE last_active IS NOT NULL AND (2024 - year(last_active)) * 12 + 1 - month(last_active) >= 12""")


# --- split cash deposits --------------------------------------------------------------------------

def split_cash_deposits(bank, threshold: int = 50000) -> DataFrame:
    """Holders whose cash deposits of one day pass ``threshold`` only together, over all their
    accounts and branches: each deposit stays within it, so none reaches the high-value table."""
    amount = F.col("txnamt")
    small = (code("txntype") == CASH_DEPOSIT) & (amount > 0) & (amount <= threshold)
    per_account = (
        ledger(bank, ["acid", "dot", "brid", "txnamt"], small & F.col("acid").isNotNull() & F.col("dot").isNotNull())
        .groupBy("acid", F.col("dot").cast("date").alias("day"), code("brid").alias("brid"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("txnamt").alias("total"))
    )
    holders = account_master(bank, ["acid", "name"]).filter(F.col("name").isNotNull())
    return (
        per_account.join(holders, "acid")
        .groupBy(text_key("name").alias("name"), "day")
        .agg(
            F.sum("n").alias("deposits"),
            F.count_distinct("acid").alias("accounts"),
            F.count_distinct("brid").alias("branches"),
            F.sum("total").cast(TOTAL).alias("total"),
        )
        .filter(F.col("total") > threshold)
    )


SPLIT_CASH_DEPOSITS_SQL = with_base("""
SELECT upper(rtrim(m.name)) AS name, CAST(l.dot AS DATE) AS day, count(*) AS deposits,
       count(DISTINCT l.acid) AS accounts, count(DISTINCT upper(rtrim(l.brid))) AS branches, sum(l.txnamt) AS total
FROM ledger l JOIN master m ON m.acid = l.acid
WHERE upper(rtrim(l.txntype)) = 'CD' AND l.txnamt > 0 AND l.txnamt <= 50000 AND l.dot IS NOT NULL AND m.name IS NOT NULL
GROUP BY 1, 2 HAVING sum(l.txnamt) > 50000""")
