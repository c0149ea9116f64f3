"""End-to-end runs: end-of-day posting, nightly audit, month-start statements, loan book, amendments.

Each run writes all its outputs into one new snapshot directory and returns its main output read
back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import add_months
from ledgerline.operators import activity as ac
from ledgerline.operators import changes as c
from ledgerline.operators import ledger as lg
from ledgerline.operators import loans as lo
from ledgerline.operators import month_nets as mn
from ledgerline.operators import spellings
from ledgerline.operators import statements as st
from ledgerline.operators.audit import integrity_violations
from ledgerline.operators.base import account_master
from ledgerline.operators.customers import customer_links, customers
from ledgerline.operators.deletes import delete_masters
from ledgerline.operators.rules import route_high_value
from ledgerline.plans.ledger import debit_penalties
from ledgerline.plans.output import Snapshot, ensure_checkpoint_dir
from ledgerline.plans.params import resolve
from ledgerline.schema import PENALTY, TOTAL, TXN_COLUMNS
from ledgerline.sources.bank import load_bank

#: Standing request to delete unused master records: a table and its keys per request.
DELETE_REQUESTS = (
    ("regions", (1, 7)),
    ("regions", (7, 99)),
    ("products", ("SB", "ZZ")),
    ("branches", ("BR1", "BR12")),
    ("users", (100000, 99000001)),
)


def daily_ledger_posting(
    spark: SparkSession, path: str, threshold: int = 50000, out: str | None = None, batch: DataFrame | None = None
) -> DataFrame:
    """End-of-day run over ``batch``, by default the bank's incoming one.

    1. number unnumbered batch rows after the largest transaction number (identical repeated rows
       share a number and are replayed as 'DUPLICATE');
    2. validate and replay every account in time order with limits and penalties; rows whose number
       an earlier run has posted are 'ALREADY_POSTED';
    3. route accepted rows over ``threshold`` to the high-value table;
    4. write a new bank, from which the next day starts: accepted rows are added to the ledger or the
       high-value table and penalties to the charges, accounts have their new balances, the batch is empty
       and all else stays in its old folders; beside them the per-row postings and the rejected rows with their verdicts.

    Returns the per-row postings."""
    ensure_checkpoint_dir(spark)
    bank = load_bank(spark, path)
    whole = c.with_high_value(bank)
    numbered = c.number_batch(whole, batch, share_copies=True)
    known = whole.txns.select("tno").join(numbered.select("tno"), "tno", "left_semi").distinct()
    rows = numbered.join(known.withColumn("_known", F.lit(True)), "tno", "left").checkpoint()
    again = rows.filter("_known").select(
        *TXN_COLUMNS, F.lit("ALREADY_POSTED").alias("verdict"), F.lit(0).cast(PENALTY).alias("penalty")
    )
    posted = lg.post_ledger(whole, rows.filter(F.col("_known").isNull()).select(*TXN_COLUMNS))
    snap = Snapshot(spark, "daily_ledger_posting", out)
    posted = snap.save("postings", posted.unionByName(again, allowMissingColumns=True))
    snap.save("rejected", posted.filter(F.col("verdict") != lg.ACCEPTED))

    accepted = posted.filter(F.col("verdict") == lg.ACCEPTED).select(*TXN_COLUMNS)
    high, normal = route_high_value(bank, threshold, rows=accepted)
    nets = {"month_nets": mn.month_nets(accepted)} if bank.has("month_nets") else {}
    snap.save_bank(
        bank,
        done=["txn_batch"],
        added={"txns": normal, "high_value_txns": high, "charges": lg.posting_charges(posted), **nets},
        accounts=c.replace_balances(bank.accounts, lg.closing_balances(posted)),
    )
    return posted


def month_end_catch_up(
    spark: SparkSession, path: str, month_start: str = "2024-02-01", out: str | None = None
) -> DataFrame:
    """Post the arrivals dated before ``month_start`` first and all others after them, the second run
    on the bank that the first one wrote.

    Returns, per account of the master, the rows that each run posted, the penalties of both and the
    final balances."""
    ensure_checkpoint_dir(spark)
    snap = Snapshot(spark, "month_end_catch_up", out)
    batch = snap.save("numbered", c.number_batch(c.with_high_value(load_bank(spark, path)), share_copies=True))
    late = F.coalesce(F.col("dot") < F.lit(month_start).cast("timestamp_ntz"), F.lit(False))
    first, second = f"{snap.path}/late", f"{snap.path}/day"
    runs = daily_ledger_posting(spark, path, out=first, batch=batch.filter(late)).withColumn("_late", F.lit(True)).unionByName(
        daily_ledger_posting(spark, first, out=second, batch=batch.filter(~late)).withColumn("_late", F.lit(False))
    )
    per_account = runs.filter(F.col("verdict") == lg.ACCEPTED).groupBy("acid").agg(
        F.count_if("_late").alias("late_posted"), F.count_if(~F.col("_late")).alias("day_posted"), F.sum("penalty").alias("penalties")
    )
    zero = F.lit(0)
    return account_master(load_bank(spark, second), ["acid", "cbal", "ubal"]).join(per_account, "acid", "left").select(
        "acid",
        F.coalesce("late_posted", zero).cast("long").alias("late_posted"),
        F.coalesce("day_posted", zero).cast("long").alias("day_posted"),
        F.coalesce("penalties", zero).cast(PENALTY).alias("penalties"),
        F.col("cbal").cast(TOTAL).alias("cbal"),
        F.col("ubal").cast(TOTAL).alias("ubal"),
    )


def integrity_audit(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Nightly data-quality report: write and return every integrity-rule violation."""
    violations = integrity_violations(load_bank(spark, path))
    return Snapshot(spark, "integrity_audit", out).save("violations", violations)


def monthly_statement_run(spark: SparkSession, path: str, as_of=None, out: str | None = None) -> DataFrame:
    """Month-start run: previous-month statement lines, summaries, below-minimum dates and printable
    statements for every account; returns the summaries.  The lines are computed once, written,
    and the written copy feeds the below-minimum dates and the printable pages."""
    as_of = resolve(spark, "as_of", as_of)
    bank = c.with_high_value(load_bank(spark, path))
    snap = Snapshot(spark, "monthly_statement_run", out)
    summary = snap.save("statement_summary", st.statement_summary(bank, as_of))
    lines = snap.save("statement_lines", st.statement_lines(bank, as_of), sort_within=["acid", "line_no"])
    with_pid = lines.join(summary.select("acid", "pid"), "acid")
    below = snap.save("below_minimum_dates", st.below_minimum_dates(bank, as_of, lines=with_pid))
    snap.save("statement_text", st.render_statements(bank, as_of, lines=lines, summary=summary, below=below))
    return summary


def close_months(spark: SparkSession, path: str, out: str | None = None) -> str:
    """Store what each account's transactions add up to per month, and the ledger by month if it is not yet;
    return the folder of the new bank, which posting and amendments keep current."""
    bank = load_bank(spark, path)
    snap = Snapshot(spark, "close_months", out)
    by_month = {} if bank.unique_tno else {"txns": bank.txns.select(*TXN_COLUMNS).limit(0)}
    snap.save_bank(bank, added=by_month, month_nets=mn.ledger_nets(c.with_high_value(bank)))
    return snap.path


def closed_month_statements(spark: SparkSession, path: str, month: str = "2023-07-01", out: str | None = None) -> DataFrame:
    """Statement summaries of a ``month`` long past, from the transactions of that month and the stored sums of
    later ones; months are closed first if the bank has no such sums."""
    if not load_bank(spark, path).has("month_nets"):
        path = close_months(spark, path, out)
    return st.statement_summary(c.with_high_value(load_bank(spark, path)), add_months(month, 1))


def loan_statement_run(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Terms and full schedules for every loan; loans that cannot be scheduled are quarantined with
    their reason.  Returns one row per loan."""
    bank = load_bank(spark, path)
    snap = Snapshot(spark, "loan_statement_run", out)
    book = snap.save("loan_book", lo.loan_book(bank))
    snap.save("quarantine", book.filter(~F.col("scheduled")))
    snap.save("loan_terms", lo.loan_terms(bank))
    snap.save("loan_schedule", lo.loan_schedule(bank))
    snap.save("loan_text", lo.render_loans(bank))
    return book


def amendment_run(spark: SparkSession, path: str, pct: int = 10, out: str | None = None) -> DataFrame:
    """Apply requested amount changes in order, refusing teller changes over ``pct`` percent; write a new
    bank with the amended months of the ledger, the accounts moved by the accepted differences and no
    open requests, and beside it the refused changes; return one outcome per change."""
    ensure_checkpoint_dir(spark)
    bank = load_bank(spark, path)
    outcomes, amended, balances = lg.apply_amendments(c.with_high_value(bank), pct)
    snap = Snapshot(spark, "amendment_run", out)
    saved = snap.save("amendment_outcomes", outcomes)
    snap.save("quarantine", saved.filter(F.col("outcome") != "APPLIED"))
    amended = snap.save("amended_txns", amended)
    nets = {"month_nets": mn.amended_nets(amended, saved)} if bank.has("month_nets") else {}
    # A transaction stays in the table that it was posted to, whatever its new amount.
    apart = {}
    if bank.has("high_value_txns"):
        high = bank.high_value_txns
        apart["high_value_txns"] = c.delete_rows(high, amended, "tno").unionByName(amended.join(high, "tno", "left_semi"))
        amended = c.delete_rows(amended, high, "tno")
    months = c.months_of(amended)
    snap.save_bank(
        bank,
        done=["txn_amendments"],
        added={"txns": c.delete_rows(c.ledger_months(bank, months), amended, "tno").unionByName(amended), **nets},
        months=months,
        accounts=c.replace_balances(bank.accounts, balances),
        **apart,
    )
    return saved


def penalty_settlement_run(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Charge penalties, post the day's batch, apply amendments and charge again, each run on the bank that
    the one before wrote; return per account, rule and period what each run charged.

    Every run reads the charges of those before it, so the last one debits only what is not charged yet, and
    pays back what an amendment made undue."""
    ensure_checkpoint_dir(spark)
    snap = Snapshot(spark, "penalty_settlement_run", out)
    runs = (
        (debit_penalties, "first", "first_charge"),
        (daily_ledger_posting, "posted", "posting_charge"),
        (amendment_run, "amended", None),
        (debit_penalties, "last", "last_charge"),
    )
    bank, charges, columns = path, [], []
    for run, name, column in runs:
        run(spark, bank, out=f"{snap.path}/{name}")
        bank = f"{snap.path}/{name}"
        if column:
            charges.append(spark.read.parquet(f"{bank}/charges.parquet").withColumn("run", F.lit(column)))
            columns.append(column)
    every = charges[0].unionByName(charges[1]).unionByName(charges[2])
    return every.groupBy("acid", "rule", "period").agg(
        *(F.coalesce(F.sum(F.when(F.col("run") == c, F.col("penalty"))), F.lit(0)).cast(PENALTY).alias(c) for c in columns)
    )


def activity_summary_refresh(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Store the summary of account activity, then post the day's batch and apply amendments, and bring the
    summary up to date from the rows of these two runs alone; return it with what changed."""
    ensure_checkpoint_dir(spark)
    snap = Snapshot(spark, "activity_summary_refresh", out)
    posted_bank, amended_bank = f"{snap.path}/posted", f"{snap.path}/amended"
    stored = snap.save("activity", ac.activity(c.with_high_value(load_bank(spark, path))))
    posted = daily_ledger_posting(spark, path, out=posted_bank).filter(F.col("verdict") == lg.ACCEPTED)
    after_posting = snap.save("activity_posted", ac.refreshed(stored, ac.summarised(posted)))
    outcomes = amendment_run(spark, posted_bank, out=amended_bank)
    amended = spark.read.parquet(f"{amended_bank}/amended_txns.parquet")
    current = snap.save("activity_amended", ac.refreshed(after_posting, ac.amended_activity(amended, outcomes)))
    return ac.compared(stored, current)


def statement_reissue_run(spark: SparkSession, path: str, as_of=None, out: str | None = None) -> DataFrame:
    """Apply requested amendments, find the previous-month statements that they make wrong, and write new
    lines and summaries for these accounts only; return the old and new balances."""
    as_of = resolve(spark, "as_of", as_of)
    snap = Snapshot(spark, "statement_reissue_run", out)
    outcomes = amendment_run(spark, path, out=f"{snap.path}/amended")
    amended = spark.read.parquet(f"{snap.path}/amended/amended_txns.parquet")
    issued, corrected = (c.with_high_value(load_bank(spark, bank)) for bank in (path, f"{snap.path}/amended"))
    corrections = snap.save("corrections", st.statement_corrections(issued, amended, outcomes, as_of))
    snap.save("statement_lines", st.statement_lines(corrected, as_of, acids=corrections))
    snap.save("statement_summary", st.statement_summary(corrected, as_of, acids=corrections))
    return corrections


def customer_master_run(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Build the customer table: write one row per holder and each account's customer; return the customers."""
    bank = load_bank(spark, path)
    snap = Snapshot(spark, "customer_master_run", out)
    snap.save("customer_accounts", customer_links(bank))
    return snap.save("customers", customers(bank))


def probable_same_customers(spark: SparkSession, path: str) -> DataFrame:
    """List pairs of customers who are probably one person under differently spelled names."""
    ensure_checkpoint_dir(spark)
    return spellings.probable_same_customers(load_bank(spark, path))


def delete_masters_run(spark: SparkSession, path: str, requests=DELETE_REQUESTS, out: str | None = None) -> DataFrame:
    """Carry out delete requests on regions, branches, products and users, each whole or not at all; write
    the four tables without the deleted records; return one outcome per request and record."""
    outcomes, remaining = delete_masters(load_bank(spark, path), requests)
    snap = Snapshot(spark, "delete_masters_run", out)
    for name, rows in remaining.items():
        snap.save(name, rows)
    return snap.save("delete_outcomes", outcomes)
