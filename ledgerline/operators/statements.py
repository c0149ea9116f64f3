"""Previous-month account statements for every account at once.

The stored ``cbal`` is the *current* balance, so a statement's opening balance is ``cbal`` minus the
signed sum of every kept transaction from the period start onwards (later and future-dated rows
included).  Where a bank stores the sums of each month (:mod:`ledgerline.operators.month_nets`), these stand
for all later transactions, and only the period's own are read.  Lines are numbered per account by
``dot, tno`` and carry a running balance, computed in hourly chunks (see :mod:`ledgerline.operators.skew`).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import add_months, code, month_start, round_half_up, signed_amount
from ledgerline.functions.dates import in_period
from ledgerline.functions.money import exact_ratio
from ledgerline.operators.base import account_master, ledger, per_row
from ledgerline.operators.month_nets import net_since
from ledgerline.operators.oracle_sql import half_up_div, with_base
from ledgerline.operators.rules import DEFAULT_MINIMUMS, minimum_for
from ledgerline.operators.skew import hour_chunk, ordered_running
from ledgerline.schema import CASH_DEPOSIT, CASH_WITHDRAWAL, CHEQUE_DEPOSIT, TOTAL, TXN_TYPES

LINES_PER_PAGE = 50
RULE = "-" * 78


def period_bounds(as_of):
    """``(start, end)``: midnight of the first day of the month before ``as_of`` and of its month."""
    end = month_start(as_of)
    return add_months(end, -1), end


def _kept_condition(bank, start):
    return (
        code("txntype").isin(*TXN_TYPES)
        & F.col("acid").isNotNull()
        & F.col("dot").isNotNull()
        & F.col("txnamt").isNotNull()
        & in_period(bank, start)
    )


def _of_accounts(rows: DataFrame, acids) -> DataFrame:
    """``rows`` of the accounts in ``acids``, a list or a table of any size; None stands for all."""
    if acids is None:
        return rows
    if isinstance(acids, DataFrame):
        return rows.join(acids.select("acid").distinct(), "acid", "left_semi")
    return rows.filter(F.col("acid").isin(list(acids)))


def _kept_rows(bank, as_of, acids=None, part: str = "all") -> DataFrame:
    """Kept ledger rows from the period start on: ``part`` 'all', 'period' (start <= dot < end) or
    'after' (dot >= end).  The bounds are applied before the de-duplication, so they reach the scan."""
    start, end = period_bounds(as_of)
    cond = _kept_condition(bank, start)
    if part == "period":
        cond = cond & in_period(bank, hi=end)
    elif part == "after":
        cond = cond & in_period(bank, end)
    rows = _of_accounts(ledger(bank, ["acid", "dot", "txntype", "chqno", "txnamt"], cond), acids)
    return rows.withColumn("txntype", code("txntype")).withColumn("_signed", signed_amount())


def _balances_after(bank, as_of, acids=None, opening: str = "stored") -> DataFrame:
    """Per master account: stored cbal and, as ``opening_balance``, the one at the period's end
    (``opening='zero'``: zero, for blank statement forms)."""
    if bank.has("month_nets"):
        later = net_since(bank, period_bounds(as_of)[1])
    else:
        later = _kept_rows(bank, as_of, acids, "after").groupBy("acid").agg(F.sum("_signed").alias("_since_start"))
    m = account_master(bank, ["acid", "pid", "brid", "name", "cbal"])
    m = _of_accounts(m, acids)
    value = (
        F.lit(0) if opening == "zero"
        else F.col("cbal") - F.coalesce(F.col("_since_start"), F.lit(0))
    )
    return m.join(later, "acid", "left").withColumn("opening_balance", value.cast(TOTAL)).drop("_since_start")


def _lines_with_pid(bank, as_of, acids=None, opening: str = "stored") -> DataFrame:
    """Lines with the account's ``pid``.  The period's rows and the later rows are read as two
    disjoint ranges; the period total per account comes from the period rows themselves (the same
    de-duplication exchange serves both), so every ledger row is read and shuffled once."""
    in_period_rows = _kept_rows(bank, as_of, acids, "period")
    # Opening = cbal - (rows after the period) - (rows of the period); the second part is the
    # period total that the line numbering below computes anyway.
    after_period = _balances_after(bank, as_of, acids, opening).select("acid", "pid", "opening_balance")
    lines = ordered_running(
        in_period_rows,
        ["acid"],
        ["dot", "tno"],
        number="line_no",
        sums={"_cum": F.col("_signed")},
        chunk=hour_chunk("dot"),
        totals=True,
    ).join(per_row(after_period), "acid")
    start_balance = F.col("opening_balance") - (F.lit(0) if opening == "zero" else F.col("_cum_total"))
    return lines.withColumn("opening_balance", start_balance).select(
        "acid",
        "pid",
        F.col("line_no").cast("int").alias("line_no"),
        "dot",
        "txntype",
        F.coalesce(F.col("chqno"), F.lit(0)).cast("long").alias("chqno"),
        "txnamt",
        (F.col("opening_balance") + F.col("_cum")).cast(TOTAL).alias("running_balance"),
        "_signed",
    )


def statement_lines(bank, as_of, acids=None, opening: str = "stored") -> DataFrame:
    """Numbered previous-month lines of every account (or of ``acids``) with the running balance,
    starting from the period's opening balance (``opening='zero'`` starts from zero)."""
    if opening not in ("stored", "zero"):
        raise ValueError("opening must be 'stored' or 'zero'")
    return _lines_with_pid(bank, as_of, acids, opening).select(
        "acid", "line_no", "dot", "txntype", "chqno", "txnamt", "running_balance"
    )


_STATEMENT_CTES = """
, kept AS (SELECT * , CASE WHEN upper(rtrim(txntype)) = 'CW' THEN -txnamt ELSE txnamt END AS s
           FROM ledger WHERE upper(rtrim(txntype)) IN ('CD', 'CW', 'CQD') AND acid IS NOT NULL
           AND dot IS NOT NULL AND txnamt IS NOT NULL AND dot >= TIMESTAMP '2023-12-01 00:00:00'),
op AS (SELECT m.acid, m.pid, m.brid, m.name, m.cbal, m.cbal - coalesce(k.s_all, 0) AS opening
       FROM master m LEFT JOIN (SELECT acid, sum(s) AS s_all FROM kept GROUP BY acid) k
       ON k.acid = m.acid),
lines AS (
  SELECT k.acid, op.pid,
         CAST(row_number() OVER (PARTITION BY k.acid ORDER BY k.dot, k.tno) AS INTEGER) AS line_no,
         k.dot, upper(rtrim(k.txntype)) AS txntype, coalesce(k.chqno, 0) AS chqno, k.txnamt, k.s,
         op.opening + sum(k.s) OVER (PARTITION BY k.acid ORDER BY k.dot, k.tno
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance
  FROM kept k JOIN op ON op.acid = k.acid
  WHERE k.dot < TIMESTAMP '2024-01-01 00:00:00')"""

STATEMENT_LINES_SQL = with_base(_STATEMENT_CTES + """
SELECT acid, line_no, dot, txntype, chqno, txnamt, running_balance FROM lines""")


def statement_summary(bank, as_of, acids=None) -> DataFrame:
    """Statement header and totals of every master account (idle accounts get zero counts)."""
    start, end = period_bounds(as_of)
    stored = bank.has("month_nets")
    kept = _kept_rows(bank, as_of, acids, "period" if stored else "all")
    in_period = F.col("dot") < end
    per_acct = kept.groupBy("acid").agg(
        F.sum("_signed").alias("_since_start"),
        F.sum(F.when(in_period, F.col("_signed"))).alias("_period"),
        F.count(F.when(in_period, True)).alias("txn_count"),
        F.count(F.when(in_period & (F.col("txntype") == CASH_DEPOSIT), True)).alias("cd_count"),
        F.count(F.when(in_period & (F.col("txntype") == CASH_WITHDRAWAL), True)).alias("cw_count"),
        F.count(F.when(in_period & (F.col("txntype") == CHEQUE_DEPOSIT), True)).alias("cqd_count"),
    )
    m = account_master(bank, ["acid", "pid", "brid", "name", "cbal"])
    m = _of_accounts(m, acids)
    if stored:
        per_acct = per_acct.drop("_since_start").join(net_since(bank, start), "acid", "full")
    opening = F.col("cbal") - F.coalesce(F.col("_since_start"), F.lit(0))
    return m.join(per_acct, "acid", "left").select(
        "acid",
        code("pid").alias("pid"),
        code("brid").alias("brid"),
        "name",
        "cbal",
        start.cast("date").alias("period_start"),
        F.date_sub(end.cast("date"), 1).alias("period_end"),
        opening.cast(TOTAL).alias("opening_balance"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("txn_count", "cd_count", "cw_count", "cqd_count")],
        (opening + F.coalesce(F.col("_period"), F.lit(0))).cast(TOTAL).alias("closing_balance"),
    )


STATEMENT_SUMMARY_SQL = with_base(_STATEMENT_CTES + """
, agg AS (SELECT acid, count(*) AS n, count(CASE WHEN txntype = 'CD' THEN 1 END) AS cd,
                 count(CASE WHEN txntype = 'CW' THEN 1 END) AS cw,
                 count(CASE WHEN txntype = 'CQD' THEN 1 END) AS cqd, sum(s) AS s
          FROM lines GROUP BY acid)
SELECT op.acid, upper(rtrim(op.pid)) AS pid, upper(rtrim(op.brid)) AS brid, op.name, op.cbal,
       DATE '2023-12-01' AS period_start, DATE '2023-12-31' AS period_end, op.opening AS opening_balance,
       coalesce(agg.n, 0) AS txn_count, coalesce(agg.cd, 0) AS cd_count, coalesce(agg.cw, 0) AS cw_count,
       coalesce(agg.cqd, 0) AS cqd_count, op.opening + coalesce(agg.s, 0) AS closing_balance
FROM op LEFT JOIN agg ON agg.acid = op.acid""")

CLOSED_MONTH_SQL = STATEMENT_SUMMARY_SQL.replace("2023-12-", "2023-07-").replace("2024-01-01", "2023-08-01")


def below_minimum_dates(
    bank, as_of, minimums: Mapping[str, int] | None = None, acids=None, lines: DataFrame | None = None
) -> DataFrame:
    """Dates of the previous month on which an account's running balance fell below its
    product's minimum (products without a minimum are skipped).  ``lines`` may pass precomputed
    statement lines carrying the account's ``pid``."""
    minimums = minimums or DEFAULT_MINIMUMS
    lines = _lines_with_pid(bank, as_of, acids) if lines is None else lines
    floor = minimum_for(F.col("pid"), minimums)
    return (
        lines.filter(floor.isNotNull() & (F.col("running_balance") < floor))
        .select("acid", F.col("dot").cast("date").alias("day"))
        .distinct()
    )


BELOW_MINIMUM_DATES_SQL = with_base(_STATEMENT_CTES + """
SELECT DISTINCT acid, CAST(dot AS DATE) AS day FROM lines
WHERE upper(rtrim(pid)) = 'SB' AND running_balance < 1000""")


# --- corrected statements --------------------------------------------------------------------------

def statement_corrections(bank, amended: DataFrame, outcomes: DataFrame, as_of) -> DataFrame:
    """Accounts whose previous-month statement amendments make wrong, with the balances as issued and as
    corrected and the number of lines with another amount.

    ``bank`` is the one that the statements were issued from.  ``amended`` has the amended transactions, from any date, and
    ``outcomes`` each change.  The stored balance moves with an amended amount, so only earlier transactions move the
    opening balance, and later ones move neither balance."""
    start, end = period_bounds(as_of)
    moved = outcomes.filter(F.col("outcome") == "APPLIED").groupBy("tno").agg(F.sum(F.col("new_amt") - F.col("old_amt")).alias("_moved"))
    earlier = F.coalesce(F.col("dot") < end, F.lit(True))  # without a date it is in no statement, but in the balance
    kept = amended.join(moved, "tno").filter((F.col("_moved") != 0) & earlier & code("txntype").isin(*TXN_TYPES))
    within, change = F.coalesce(F.col("dot") >= start, F.lit(False)), signed_amount(amount="_moved")
    wrong = (
        kept.groupBy("acid")
        .agg(
            F.sum(F.when(within, 0).otherwise(change)).alias("_before"), F.sum(change).alias("_all"),
            F.count_if(within).alias("amended_lines"),
        )
        .filter((F.col("_before") != 0) | (F.col("amended_lines") > 0))
    )
    issued = statement_summary(bank, as_of, acids=wrong)
    opening, closing = F.col("opening_balance"), F.col("closing_balance")
    return issued.join(wrong, "acid").filter(F.col("cbal").isNotNull() | (F.col("amended_lines") > 0)).select(
        "acid",
        opening.alias("old_opening"), (opening + F.col("_before")).cast(TOTAL).alias("new_opening"),
        closing.alias("old_closing"), (closing + F.col("_all")).cast(TOTAL).alias("new_closing"),
        "amended_lines",
    )


# --- balance history -------------------------------------------------------------------------------

def monthly_balances(bank, first: str = "2023-01-01", last: str = "2024-01-01") -> DataFrame:
    """Opening, closing, lowest and average end-of-day balance of every master account for each month
    from ``first`` to ``last``, idle months included.

    A balance only changes on days with transactions, so a month's figures follow from the net amount
    of each such day: it counts for the average on that day and on all days left in the month."""
    start, stop = month_start(first), add_months(month_start(last), 1).cast("date")
    # Whatever happened after the last month is one more movement, in the month after it.
    day = F.least(F.col("dot").cast("date"), stop)
    days = (
        ledger(bank, ["acid", "dot", "txntype", "txnamt"], _kept_condition(bank, start))
        .groupBy("acid", day.alias("day"))
        .agg(F.sum(signed_amount()).alias("_net"))
        .withColumn("month", F.trunc("day", "month"))
    )
    so_far = Window.partitionBy("acid", "month").orderBy("day")
    months = days.withColumn("_change", F.sum("_net").over(so_far)).groupBy("acid", "month").agg(
        F.sum("_net").alias("_net"),
        F.sum(F.col("_net") * (F.datediff(F.last_day("day"), "day") + 1)).alias("_net_days"),
        F.min("_change").alias("_lowest"),
        F.min("day").alias("_first_day"),
    )
    all_months = F.explode(F.sequence(start.cast("date"), stop, F.expr("INTERVAL 1 MONTH")))
    accounts = account_master(bank, ["acid", "cbal"]).withColumn("month", all_months)
    onwards = Window.partitionBy("acid").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0)
    net, length = F.coalesce("_net", zero), F.dayofmonth(F.last_day("month"))
    # The opening balance is itself a daily balance unless the month's first day has transactions.
    change = F.when(F.col("_first_day") == F.col("month"), F.col("_lowest")).otherwise(F.least("_lowest", zero))
    balance_days = F.col("opening") * length + F.coalesce("_net_days", zero)
    return (
        accounts.join(months, ["acid", "month"], "left")
        .withColumn("opening", (F.col("cbal") - F.sum(net).over(onwards)).cast(TOTAL))
        .filter(F.col("month") < stop)
        .select(
            "acid",
            "month",
            "opening",
            (F.col("opening") + net).cast(TOTAL).alias("closing"),
            (F.col("opening") + change).cast(TOTAL).alias("lowest"),
            round_half_up(exact_ratio(balance_days, length), 4).alias("average"),
        )
    )


MONTHLY_BALANCES_SQL = with_base(f"""
, moved AS (SELECT acid, least(CAST(dot AS DATE), DATE '2024-02-01') AS day,
                   sum(CASE WHEN upper(rtrim(txntype)) = 'CW' THEN -txnamt ELSE txnamt END) AS s
            FROM ledger WHERE upper(rtrim(txntype)) IN ('CD', 'CW', 'CQD') AND acid IS NOT NULL
            AND txnamt IS NOT NULL AND dot >= TIMESTAMP '2023-01-01 00:00:00' GROUP BY ALL),
days AS (SELECT acid, cbal, CAST(d AS DATE) AS day
         FROM master, generate_series(DATE '2022-12-31', DATE '2024-02-01', INTERVAL 1 DAY) AS t(d)),
daily AS (SELECT d.acid, d.day, d.cbal - coalesce(sum(m.s) OVER (PARTITION BY d.acid ORDER BY d.day DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS balance
          FROM days d LEFT JOIN moved m ON m.acid = d.acid AND m.day = d.day),
pairs AS (SELECT *, lag(balance) OVER (PARTITION BY acid ORDER BY day) AS before FROM daily)
SELECT acid, CAST(date_trunc('month', day) AS DATE) AS month, arg_min(before, day) AS opening,
       arg_max(balance, day) AS closing, min(balance) AS lowest,
       {half_up_div("sum(balance)", "count(*)", 4)} AS average
FROM pairs WHERE day BETWEEN DATE '2023-01-01' AND DATE '2024-01-31' GROUP BY 1, 2""")


# --- printable statements -------------------------------------------------------------------------

def _money_text(col) -> F.Column:
    return F.coalesce(col.cast("decimal(38,2)").cast("string"), F.lit("-"))


def _date_text(col) -> F.Column:
    return F.date_format(col, "yyyy-MM-dd")


def _column(text, width: int) -> F.Column:
    """``text`` in a column of ``width`` characters, to its right, or to its left if negative."""
    return F.lpad(text, width, " ") if width > 0 else F.rpad(text, -width, " ")


def render_statements(
    bank,
    as_of,
    acids=None,
    minimums: Mapping[str, int] | None = None,
    bank_name: str = "RETAIL BANK",
    lines_per_page: int = LINES_PER_PAGE,
    lines: DataFrame | None = None,
    summary: DataFrame | None = None,
    below: DataFrame | None = None,
) -> DataFrame:
    """Printable previous-month statements, one row per account and page.

    Output ``acid, page, pages, text``; :func:`printed_statement` reads one account's pages as one text.  Page 1 starts with the header; the last page ends with the
    totals, the below-minimum dates and the closing balance.  Each page holds at most
    ``lines_per_page`` transaction lines, so the text of a very busy account is split over many rows
    instead of being gathered into one value.  ``lines``, ``summary`` and ``below`` may pass
    precomputed inputs."""
    minimums = minimums or DEFAULT_MINIMUMS
    start, end = period_bounds(as_of)
    summary = statement_summary(bank, as_of, acids) if summary is None else summary
    lines = _lines_with_pid(bank, as_of, acids) if lines is None else lines
    below = below_minimum_dates(bank, as_of, minimums, acids, lines=lines) if below is None else below
    per_page = F.lit(lines_per_page)

    widths = {"No": -6, "Posted": -12, "Kind": -6, "Cheque": 12, "Amount": 20, "Balance": 22}
    values = (
        F.col("line_no").cast("string"), _date_text("dot"), F.col("txntype"), F.col("chqno").cast("string"),
        _money_text(F.col("txnamt")), _money_text(F.col("running_balance")),
    )
    line_text = F.concat_ws("", *(_column(v, w) for v, w in zip(values, widths.values())))
    body = lines.select(
        "acid",
        F.floor((F.col("line_no") - 1) / per_page).cast("int").alias("page"),
        F.col("line_no").cast("long").alias("pos"),
        line_text.alias("text"),
    )

    header_text = F.concat_ws(
        "\n",
        F.lit(f"{bank_name}: account statement"),
        F.concat(_date_text(start), F.lit(" to "), _date_text(F.date_sub(end.cast("date"), 1))),
        F.lit(""),
        F.concat_ws(" ", F.lit("Account"), F.col("acid").cast("string"), F.lit("of"), F.coalesce("name", F.lit("an unnamed holder"))),
        F.concat(F.lit("held at "), F.coalesce("brid", F.lit("no branch")), F.lit(" as "), F.coalesce("pid", F.lit("no product"))),
        F.concat(F.lit("Brought forward: "), _money_text(F.col("opening_balance"))),
        F.lit(""),
        F.lit("".join(f"{head:{'>' if width > 0 else '<'}{abs(width)}}" for head, width in widths.items())),
        F.lit(RULE),
    )
    header = summary.select(
        "acid", F.lit(0).alias("page"), F.lit(-1).cast("long").alias("pos"), header_text.alias("text")
    )

    dates = below.groupBy("acid").agg(F.array_sort(F.collect_list("day")).alias("_days"))  # <= 31 days
    last_page = F.greatest(F.floor((F.col("txn_count") - 1) / per_page), F.lit(0)).cast("int")
    below_minimum = F.array_join(F.transform("_days", lambda d: _date_text(d)), ", ")
    footer_text = F.concat_ws(
        "\n",
        F.lit(RULE),
        F.concat(F.lit("Carried forward: "), _money_text(F.col("closing_balance"))),
        F.format_string(
            "Entries: %d, of them %d paid in as cash, %d by cheque and %d withdrawn", "txn_count", "cd_count", "cqd_count", "cw_count"
        ),
        F.when(F.size("_days") > 0, F.concat(F.lit("Under the minimum balance on "), below_minimum)),
    )
    footer = summary.join(dates, "acid", "left").select(
        "acid", last_page.alias("page"), F.lit(1 << 62).cast("long").alias("pos"), footer_text.alias("text")
    )
    pages_of = summary.select("acid", (last_page + 1).alias("pages"))

    parts = body.unionByName(header).unionByName(footer)
    pages = parts.groupBy("acid", "page").agg(
        F.array_sort(F.collect_list(F.struct("pos", "text"))).alias("_parts")  # bounded by page size
    )
    return pages.join(pages_of, "acid").select(
        "acid",
        (F.col("page") + 1).alias("page"),
        "pages",
        F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text"),
    )


def printed_statement(pages: DataFrame, acid: int) -> Iterator[str]:
    """The statement of one account from its ``pages``, however many: page after page, as a file is written."""
    own = pages.filter(F.col("acid") == acid).orderBy("page").select("text")
    return (row["text"] for row in own.toLocalIterator())
