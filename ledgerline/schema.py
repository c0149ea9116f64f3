"""Declared schemas of the bank tables.

Money is an exact ``decimal(19,4)`` and every time is a timestamp without time zone, so results do
not depend on the session time zone.  Tables are always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)
TOTAL = DecimalType(38, 4)
PENALTY = DecimalType(18, 2)
TS = TimestampNTZType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TXN_FIELDS = (
    ("tno", LongType()),
    ("dot", TS),
    ("acid", LongType()),
    ("brid", StringType()),
    ("txntype", StringType()),
    ("chqno", LongType()),
    ("chqdate", TS),
    ("txnamt", MONEY),
    ("uid", LongType()),
)

TABLES: dict[str, StructType] = {
    "regions": _struct(("rid", LongType()), ("rname", StringType())),
    "branches": _struct(("brid", StringType()), ("brname", StringType()), ("rid", LongType())),
    "products": _struct(("pid", StringType()), ("pname", StringType())),
    "users": _struct(
        ("uid", LongType()), ("uname", StringType()), ("desgn", StringType()), ("brid", StringType())
    ),
    "accounts": _struct(
        ("acid", LongType()),
        ("name", StringType()),
        ("address", StringType()),
        ("brid", StringType()),
        ("pid", StringType()),
        ("doo", TS),
        ("cbal", MONEY),
        ("ubal", MONEY),
        ("status", StringType()),
    ),
    "txns": _struct(*TXN_FIELDS),
    "txn_batch": _struct(*TXN_FIELDS),
    "txn_amendments": _struct(
        ("change_id", LongType()),
        ("tno", LongType()),
        ("txnamt", MONEY),
        ("uid", LongType()),
        ("changed_at", TS),
    ),
    "status_changes": _struct(
        ("request_id", LongType()),
        ("acid", LongType()),
        ("status", StringType()),
        ("requested_at", TS),
    ),
    "loans": _struct(
        ("loan_id", LongType()),
        ("principal", MONEY),
        ("roi", IntegerType()),
        ("tenure_years", IntegerType()),
        ("start_ts", TS),
    ),
}

# Tables that a bank gains through the runs that change it.
KEPT_TABLES: dict[str, StructType] = {
    "high_value_txns": TABLES["txns"],
    "charges": _struct(("acid", LongType()), ("rule", StringType()), ("period", DateType()), ("penalty", PENALTY)),
    "month_nets": _struct(("acid", LongType()), ("month", DateType()), ("net", TOTAL)),
}

# Code columns compared the way the source system does: trailing blanks and case are ignored.
CODE_COLUMNS = frozenset({"brid", "pid", "txntype", "status", "desgn"})

TXN_COLUMNS = [name for name, _ in TXN_FIELDS]

# Transaction types: cash deposit, cash withdrawal, cheque deposit.
CASH_DEPOSIT = "CD"
CASH_WITHDRAWAL = "CW"
CHEQUE_DEPOSIT = "CQD"
TXN_TYPES = (CASH_WITHDRAWAL, CASH_DEPOSIT, CHEQUE_DEPOSIT)

# Account status codes: open, closed, inoperative.
OPEN = "O"
CLOSED = "C"
INOPERATIVE = "I"

SAVINGS = "SB"
