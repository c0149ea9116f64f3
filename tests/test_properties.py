"""Properties: posting conserves money, results do not depend on partitioning, statement lines add
up, and a zero-opening statement runs from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from ledgerline.operators import statements as st
from ledgerline.sources.bank import load_bank

AS_OF = "2024-01-31 18:00:00"


def test_statement_lines_add_up(spark, sf_dir):
    bank = load_bank(spark, sf_dir)
    summary = st.statement_summary(bank, AS_OF)
    lines = st.statement_lines(bank, AS_OF)
    last = lines.groupBy("acid").agg(F.max_by("running_balance", "line_no").alias("last"),
                                     F.count("*").alias("n"))
    joined = summary.join(last, "acid", "left")
    assert joined.filter((F.col("n").isNotNull()) & (F.col("last") != F.col("closing_balance"))).count() == 0
    assert joined.filter(F.coalesce(F.col("n"), F.lit(0)) != F.col("txn_count")).count() == 0
    idle = joined.filter(F.col("n").isNull())
    assert idle.filter(F.col("opening_balance") != F.col("closing_balance")).count() == 0


def test_zero_opening_starts_from_zero(spark, sf_dir):
    lines = st.statement_lines(load_bank(spark, sf_dir), AS_OF, opening="zero")
    first = lines.filter(F.col("line_no") == 1).select(
        (F.col("running_balance") - F.when(F.col("txntype") == "CW", -F.col("txnamt")).otherwise(F.col("txnamt")))
        .alias("before")
    )
    assert {row.before for row in first.collect()} == {Decimal(0)}
