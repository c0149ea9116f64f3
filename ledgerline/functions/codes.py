"""Business codes (branch, product, type, status, designation) compare ignoring trailing blanks and case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code(column: str | Column) -> Column:
    """Normalised code: trailing blanks removed, upper-cased.  Idempotent; null stays null."""
    col = F.col(column) if isinstance(column, str) else column
    return F.upper(F.rtrim(col))


def text_key(column: str | Column) -> Column:
    """Holder names and addresses compared case-blind, ignoring trailing blanks."""
    return code(column)
