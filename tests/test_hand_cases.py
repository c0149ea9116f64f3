"""Hand cases for the rules, on small made-up banks built by the tests (boundaries included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from ledgerline.operators import rules as r
from ledgerline.operators import statements as st
from ledgerline.schema import TABLES
from ledgerline.sources.bank import load_bank

ts = dt.datetime
D = Decimal


def _bank(spark, scratch, name, **tables):
    path = f"{scratch}/hand-{name}"
    for table in ("accounts", "txns", "txn_batch", "users", "txn_amendments", "status_changes"):
        rows = tables.get(table, [])
        spark.createDataFrame(rows, TABLES[table]).write.parquet(f"{path}/{table}.parquet")
    return load_bank(spark, path)


def _acct(acid, cbal, ubal=None, status="O", pid="SB"):
    return (acid, f"Holder {acid}", None, "BR1", pid, ts(2020, 1, 1), D(cbal), D(ubal if ubal is not None else cbal), status)


def _txn(tno, when, acid, kind, amount, uid=1):
    return (tno, when, acid, "BR1", kind, None, None, D(amount), uid)


def test_teller_amendment_over_ten_percent(spark, scratch):
    users = [(7, "T", "Teller", "BR1"), (8, "M", "Manager", "BR1")]
    txns = [_txn(1, ts(2024, 3, 1), 101, "CD", 5000)]
    changes = [(1, 1, D(2500), 7, ts(2024, 3, 2)),   # teller, -50%: flagged
               (2, 1, D(5500), 7, ts(2024, 3, 2)),   # teller, exactly +10%: allowed
               (3, 1, D(2500), 8, ts(2024, 3, 2))]   # manager: never flagged
    bank = _bank(spark, scratch, "amend", accounts=[_acct(101, 9000)], txns=txns, users=users,
                 txn_amendments=changes)
    assert {x.change_id for x in r.excessive_amendments(bank).collect()} == {1}


def test_fourth_cash_deposit_of_a_month(spark, scratch):
    txns = [_txn(i, ts(2024, 3, d, 9), 101, "CD", a)
            for i, (d, a) in enumerate([(1, 2000), (5, 1500), (9, 1800), (20, 2500)], start=1)]
    txns.append(_txn(9, ts(2024, 4, 1, 9), 101, "CD", 100))
    bank = _bank(spark, scratch, "cd-month", accounts=[_acct(101, 9000)], txns=txns)
    assert [(x.tno, x.seq) for x in r.excess_deposits(bank).collect()] == [(4, 4)]


def test_closing_with_cheques_in_transit_is_refused(spark, scratch):
    accounts = [_acct(123, 1000, 1500), _acct(124, 1000, 1000)]
    requests = [(1, 123, "c ", ts(2024, 1, 5)), (2, 124, "C", ts(2024, 1, 5)),
                (3, 124, "I", ts(2024, 1, 4))]
    bank = _bank(spark, scratch, "close", accounts=accounts, status_changes=requests)
    outcomes, snapshot = r.change_status(bank)
    got = {x.acid: (x.outcome, x.new_status) for x in outcomes.collect()}
    assert got == {123: ("REFUSED", "O"), 124: ("APPLIED", "C")}
    assert {x.acid: x.status for x in snapshot.collect()} == {123: "O", 124: "C"}


def test_deposit_then_equal_withdrawal_leaves_balances(spark, scratch):
    batch = [_txn(1, ts(2024, 3, 1, 9), 101, "CD", 10000), _txn(2, ts(2024, 3, 1, 10), 101, "CW", 10000)]
    bank = _bank(spark, scratch, "net-zero", accounts=[_acct(101, 1400, 1500)], txn_batch=batch)
    row = r.post_balances(bank).collect()[0]
    assert (row.cbal, row.ubal, row.posted) == (D("1400"), D("1500"), 2)


@pytest.mark.parametrize("amount,breach", [(1000, True), (500, False)])
def test_withdrawal_below_the_floor(spark, scratch, amount, breach):
    bank = _bank(spark, scratch, f"floor-{amount}", accounts=[_acct(154, 1500, pid="CA")],
                 txn_batch=[_txn(1, ts(2024, 3, 1), 154, "CW", amount)])
    assert (r.minimum_balance_breaches(bank).count() == 1) is breach
    assert r.insufficient_funds(bank).count() == 0


def test_seven_transactions_in_a_month_cost_one_hundred(spark, scratch):
    txns = [_txn(i, ts(2024, 4, i, 9), 101, "CW", 100) for i in range(1, 8)]
    bank = _bank(spark, scratch, "fee", accounts=[_acct(101, 90000)], txns=txns)
    rows = r.count_penalties(bank).collect()
    assert [(x.acid, x.month, x.txn_count, x.penalty) for x in rows] == [(101, dt.date(2024, 4, 1), 7, D("100.00"))]


def test_statement_from_zero(spark, scratch):
    txns = [_txn(1, ts(2021, 2, 3), 101, "CD", 10000), _txn(2, ts(2021, 2, 9), 101, "CD", 20000),
            _txn(3, ts(2021, 2, 20), 101, "CW", 5000)]
    bank = _bank(spark, scratch, "statement", accounts=[_acct(101, 1400)], txns=txns)
    lines = st.statement_lines(bank, "2021-03-10 12:00:00", opening="zero").orderBy("line_no").collect()
    assert [x.running_balance for x in lines] == [D(10000), D(30000), D(25000)]
    stored = st.statement_lines(bank, "2021-03-10 12:00:00").orderBy("line_no").collect()
    # The stored balance is current, so the period opens at 1,400 - 25,000.
    assert [x.running_balance for x in stored] == [D(-13600), D(6400), D(1400)]


def test_restrict_delete_of_branches_referenced_by_accounts(spark, scratch):
    """The same rule for another parent: branches still holding accounts cannot be deleted."""
    from ledgerline.functions import code

    branches = spark.createDataFrame([("BR1", "Main", 1), ("br2 ", "Spare", 1)], TABLES["branches"])
    accounts = spark.createDataFrame([_acct(101, 5000)], TABLES["accounts"])
    outcomes, remaining = r.restrict_delete_keys(
        spark, branches, code(branches["brid"]), accounts, code(accounts["brid"]), ["BR1", "BR2", "BR9"]
    )
    got = {x.key: (x.outcome, x.references) for x in outcomes.collect()}
    assert got == {"BR1": ("BLOCKED", 1), "BR2": ("DELETED", 0), "BR9": ("ABSENT", 0)}
    assert [x.brid for x in remaining.collect()] == ["BR1"]
