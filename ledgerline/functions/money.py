"""Exact decimal money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.codes import code
from ledgerline.schema import CASH_DEPOSIT, CASH_WITHDRAWAL, CHEQUE_DEPOSIT


def round_half_up(col: Column, scale: int, precision: int = 38) -> Column:
    """Decimal rounding half away from zero, then a fixed decimal type."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def signed_amount(txntype: str | Column = "txntype", amount: str | Column = "txnamt") -> Column:
    """Deposits (cash and cheque) add to a balance and cash withdrawals subtract; any other type
    contributes nothing.  Null amounts stay null."""
    t = code(txntype)
    amt = F.col(amount) if isinstance(amount, str) else amount
    return (
        F.when(t.isin(CASH_DEPOSIT, CHEQUE_DEPOSIT), amt)
        .when(t == CASH_WITHDRAWAL, -amt)
    )


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator with at least 12 fractional digits, so a later rounding to 2 or 4
    places is the exact half-up rounding of the true quotient."""
    return numerator.cast("decimal(26,4)") / denominator.cast("decimal(20,0)")
