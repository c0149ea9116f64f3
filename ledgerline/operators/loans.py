"""Flat-rate loan terms and instalment schedules for a whole loan book.

Interest is flat: ``principal * roi * tenure_years / 100``; the instalment is the total over
``12 * tenure_years`` months, rounded half up to 2 decimals and not adjusted on the last month.
A schedule is a generator (``explode(sequence(...))``) on each loan: no shuffle, and its size per
loan is bounded by the tenure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import exact_ratio
from ledgerline.operators.base import distinct_rows
from ledgerline.operators.oracle_sql import half_up_div



def _loans(bank) -> DataFrame:
    return distinct_rows(bank.loans, "loan_id")  # repeated rows are copies


def _planned_loans(bank) -> DataFrame:
    """Loans that can be scheduled, with their terms, dealt to as many tasks as shuffles have.

    Their plans are hundreds of times larger than they are, which Spark cannot know when it joins small
    partitions into one.  Nor does it know when it joins plans with another table: the hint keeps it from sending
    all of them through the driver."""
    tasks = int(bank.spark.conf.get("spark.sql.shuffle.partitions"))
    loans = distinct_rows(bank.loans.repartition(tasks, "loan_id"), "loan_id")
    return _terms(loans.filter(_reason().isNull())).hint("merge")


def _reason():
    return (
        F.when(F.col("tenure_years") < 1, "BAD_TENURE")
        .when(F.col("roi").isNull(), "MISSING_RATE")
        .when(F.col("principal").isNull(), "MISSING_PRINCIPAL")
    )


def _terms(df: DataFrame) -> DataFrame:
    interest = (
        F.col("principal").cast("decimal(24,4)")
        * F.col("roi").cast("decimal(5,0)")
        * F.col("tenure_years").cast("decimal(5,0)")
        / F.lit(100)
    ).cast("decimal(38,4)")
    months = F.col("tenure_years") * 12
    total = (F.col("principal") + F.col("interest")).cast("decimal(38,4)")
    return (
        df.withColumn("interest", interest)
        .withColumn("total", total)
        .withColumn("instalment", F.round(exact_ratio(F.col("total"), months), 2).cast("decimal(38,2)"))
        .withColumn("n_instalments", months.cast("int"))
    )


def loan_terms(bank) -> DataFrame:
    """Flat interest, total repayable and monthly instalment of every loan that can be scheduled."""
    good = _loans(bank).filter(_reason().isNull())
    return _terms(good).select("loan_id", "principal", "interest", "total", "instalment")


_INTEREST = "CAST(principal * roi * tenure_years * 0.01 AS DECIMAL(38,4))"
_TOTAL = f"CAST(principal + {_INTEREST} AS DECIMAL(38,4))"
_INSTALMENT = half_up_div(_TOTAL, "12 * tenure_years", 2)

LOAN_TERMS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM loans
           WHERE principal IS NOT NULL AND roi IS NOT NULL AND tenure_years >= 1)
SELECT loan_id, principal, {_INTEREST} AS interest, {_TOTAL} AS total, {_INSTALMENT} AS instalment
FROM l"""


def loan_book(bank) -> DataFrame:
    """Every distinct loan with ``scheduled``/``reason`` and, when schedulable, its terms."""
    loans = _loans(bank).withColumn("reason", _reason())
    ok = F.col("reason").isNull()
    t = _terms(loans)
    return t.select(
        "loan_id",
        ok.alias("scheduled"),
        "reason",
        F.when(ok, F.col("interest")).alias("interest"),
        F.when(ok, F.col("total")).alias("total"),
        F.when(ok, F.col("instalment")).alias("instalment"),
        F.when(ok, F.col("n_instalments")).otherwise(F.lit(0)).cast("int").alias("n_instalments"),
    )


LOAN_BOOK_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM loans),
r AS (SELECT *, CASE WHEN tenure_years < 1 THEN 'BAD_TENURE' WHEN roi IS NULL THEN 'MISSING_RATE'
                     WHEN principal IS NULL THEN 'MISSING_PRINCIPAL' END AS reason FROM l)
SELECT loan_id, reason IS NULL AS scheduled, reason,
       CASE WHEN reason IS NULL THEN {_INTEREST} END AS interest,
       CASE WHEN reason IS NULL THEN {_TOTAL} END AS total,
       CASE WHEN reason IS NULL THEN {_INSTALMENT} END AS instalment,
       CAST(CASE WHEN reason IS NULL THEN 12 * tenure_years ELSE 0 END AS INTEGER) AS n_instalments
FROM r"""


def _due(month_no: Column) -> Column:
    return F.timestamp_add("MONTH", month_no, F.col("start_ts"))


def loan_schedule(bank) -> DataFrame:
    """One row per loan and month 1 .. 12 * tenure: due time (start plus that many calendar months,
    each computed from the start, time of day kept, month-end clamped) and the instalment."""
    months = _planned_loans(bank).select(
        "loan_id", "start_ts", "instalment",
        F.explode(F.sequence(F.lit(1), F.col("n_instalments"))).alias("month_no"),
    )
    return months.select(
        "loan_id",
        F.col("month_no").cast("int").alias("month_no"),
        _due(F.col("month_no")).alias("due_ts"),
        F.col("instalment").alias("amount"),
    )


LOAN_SCHEDULE_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM loans
           WHERE principal IS NOT NULL AND roi IS NOT NULL AND tenure_years >= 1),
t AS (SELECT loan_id, start_ts, tenure_years, {_INSTALMENT} AS amount FROM l)
SELECT loan_id, CAST(m AS INTEGER) AS month_no, start_ts + to_months(CAST(m AS INTEGER)) AS due_ts, amount
FROM t, range(1, 12 * tenure_years + 1) AS g(m)"""


def render_loans(bank) -> DataFrame:
    """One printable repayment plan per loan (at most 12 * 255 lines, so bounded), with the total to
    repay.  Output ``loan_id, text``.

    Each plan is printed from its loan's own row: plans are far larger than loans, so they are
    neither shuffled nor joined."""

    def line(month_no: Column) -> Column:
        return F.concat_ws(
            "", F.lpad(month_no.cast("string"), 5, " "), F.lit("  "), F.date_format(_due(month_no), "yyyy-MM-dd"),
            F.lpad(F.col("instalment").cast("string"), 18, " "),
        )

    rupees = [F.col(c).cast("decimal(38,2)").cast("string") for c in ("principal", "total")]
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Repayment plan for loan "), F.col("loan_id").cast("string")),
        F.concat(rupees[0], F.lit(" rupees over "), F.col("tenure_years").cast("string"), F.lit(" years at "),
                 F.col("roi").cast("string"), F.lit("% a year on the full amount")),
        F.lit(""),
        F.array_join(F.transform(F.sequence(F.lit(1), F.col("n_instalments")), line), "\n"),
        F.lit(""),
        F.concat(F.lit("To repay in all: "), rupees[1]),
    )
    return _planned_loans(bank).select("loan_id", text.alias("text"))
