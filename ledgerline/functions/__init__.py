"""Column expressions shared by all jobs; every one stays inside Spark's code generation."""

from ledgerline.functions.codes import code
from ledgerline.functions.dates import (
    add_months,
    as_timestamp,
    day_of,
    days_before,
    month_distance,
    month_start,
    next_day,
)
from ledgerline.functions.money import round_half_up, signed_amount

__all__ = [
    "add_months",
    "as_timestamp",
    "code",
    "day_of",
    "days_before",
    "month_distance",
    "month_start",
    "next_day",
    "round_half_up",
    "signed_amount",
]
