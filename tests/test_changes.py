"""Table changes, snapshot writes, schema refusal and numbering in chunks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import rules as r
from ledgerline.operators import statements as st
from ledgerline.operators.skew import hour_chunk, ordered_running
from ledgerline.plans import changes as jc
from ledgerline.plans import rules as jr
from ledgerline.sources.bank import SchemaMismatch, load_bank
from tests.compare import assert_same_rows, rows_of


def test_append_numbers_missing_tnos_densely(spark, sf_dir, duck_sf):
    out = jc.append_txns(spark, sf_dir)
    n_txns, n_batch, n_null, top = duck_sf.execute(
        "SELECT (SELECT count(*) FROM txns), (SELECT count(*) FROM txn_batch), "
        "(SELECT count(*) FROM txn_batch WHERE tno IS NULL), "
        "(SELECT max(tno) FROM (SELECT tno FROM txns UNION ALL SELECT tno FROM txn_batch))"
    ).fetchall()[0]
    assert out.count() == n_txns + n_batch
    new = out.filter(F.col("tno") > top).select("tno").collect()
    assert sorted(x.tno for x in new) == list(range(top + 1, top + n_null + 1))
    kept = out.filter(F.col("tno") <= top)
    assert_same_rows(
        kept, duck_sf, "SELECT * FROM txns UNION ALL SELECT * FROM txn_batch WHERE tno IS NOT NULL"
    )


def test_write_snapshot_round_trip(spark, sf_dir, duck_sf, scratch):
    out = f"{scratch}/snapshot-test"
    ledger_part = jc.write_snapshot(spark, sf_dir, out=out)
    assert ledger_part.columns[-1] == "txn_month"
    assert_same_rows(
        ledger_part,
        duck_sf,
        "SELECT *, CAST(date_trunc('month', dot) AS DATE) AS txn_month FROM (SELECT DISTINCT * FROM txns) "
        "WHERE txnamt IS NULL OR txnamt <= 50000",
    )
    high = spark.read.parquet(f"{out}/high_value_txns.parquet")
    assert high.filter(F.col("txnamt") <= 50000).count() == 0
    accounts = spark.read.parquet(f"{out}/accounts.parquet")
    assert accounts.count() == duck_sf.execute("SELECT count(*) FROM accounts").fetchall()[0][0]
    # The snapshot opens as a bank; date-bounded questions prune month directories there and give
    # the same answers as on the source tables.
    from ledgerline.operators import questions as q

    snap_bank = load_bank(spark, out)
    assert snap_bank.month_partitioned and snap_bank.unique_tno
    assert not load_bank(spark, sf_dir).unique_tno
    df = q.recent_deposits(snap_bank, "2024-01-31 18:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(txn_month" in plan and "txn_month#" in plan
    assert plan.count("Exchange") == 1  # only the branch aggregate; no de-duplication shuffle
    high_value = F.coalesce(F.col("txnamt") > 50000, F.lit(False))
    source = load_bank(spark, sf_dir).with_table(
        "txns", spark.read.parquet(f"{sf_dir}/txns.parquet").filter(~high_value)
    )
    assert rows_of(df) == rows_of(q.recent_deposits(source, "2024-01-31 18:00:00"))


def test_restrict_delete_blocks_products_with_accounts(spark, sf_dir, duck_sf, scratch):
    out = f"{scratch}/delete-test"
    got = {row.pid: (row.outcome, row.accounts) for row in jr.restrict_delete(spark, sf_dir, out=out).collect()}
    want = {}
    for code in ("SB", "PP", "ZZ"):
        held, listed = duck_sf.execute(
            f"SELECT (SELECT count(*) FROM accounts WHERE upper(rtrim(pid)) = '{code}'), "
            f"(SELECT count(*) FROM products WHERE upper(rtrim(pid)) = '{code}')"
        ).fetchall()[0]
        want[code] = ("BLOCKED", held) if held else (("DELETED" if listed else "ABSENT"), 0)
    assert got == want
    remaining = {row.pid.rstrip().upper() for row in spark.read.parquet(f"{out}/products.parquet").collect()}
    deleted = {code for code, (outcome, _) in want.items() if outcome == "DELETED"}
    assert not (remaining & deleted) and "SB" in remaining


def test_scan_refuses_a_table_with_other_types(spark, sf_dir, scratch):
    bad = f"{scratch}/bad-bank"
    (spark.read.parquet(f"{sf_dir}/regions.parquet")
     .withColumn("rid", F.col("rid").cast("int"))
     .write.parquet(f"{bad}/regions.parquet"))
    with pytest.raises(SchemaMismatch):
        load_bank(spark, bad).regions


def test_scan_normalises_codes_idempotently(spark, sf_dir):
    txns = jc.scan_bank(spark, sf_dir)
    assert txns.filter(F.col("txntype") != F.upper(F.rtrim("txntype"))).count() == 0
    assert txns.count() == spark.read.parquet(f"{sf_dir}/txns.parquet").count()


def test_chunked_numbering_gives_the_plain_window_result(spark, sf_dir):
    bank = load_bank(spark, sf_dir)
    rows = r.ledger(bank, ["acid", "dot", "txnamt"], F.col("acid").isNotNull() & F.col("dot").isNotNull()
                    & F.col("txnamt").isNotNull())
    args = dict(keys=["acid"], order=["dot", "tno"], number="n", sums={"s": F.col("txnamt")})
    plain = ordered_running(rows, **args)
    split = ordered_running(rows, chunk=hour_chunk("dot"), **args)
    assert rows_of(plain.select("tno", "n", "s")) == rows_of(split.select("tno", "n", "s"))


def test_numbered_rows_match_sql(spark, sf_dir, duck_sf):
    lines = st.statement_lines(load_bank(spark, sf_dir), "2024-01-31 18:00:00")
    assert_same_rows(lines, duck_sf, st.STATEMENT_LINES_SQL)
    rule = r.excess_withdrawals(load_bank(spark, sf_dir))
    assert_same_rows(rule, duck_sf, r.EXCESS_WITHDRAWALS_SQL)


def test_hand_cases_from_the_rule_book(spark, scratch):
    """Small hand-made bank (made up for the test) covering the documented boundary cases."""
    from ledgerline.schema import TABLES

    ts = dt.datetime
    accounts = [
        (101, "Holder A", "Addr 1", "BR1", "SB", ts(2020, 1, 1), Decimal("1400"), Decimal("1400"), "O"),
        (168, "Anil", "Addr 2", "BR1 ", "sb", ts(2020, 1, 1), Decimal("1000"), Decimal("900"), "O"),
        (154, "Rita", None, "BR2", "CA", ts(2020, 1, 1), Decimal("1500"), Decimal("1500"), "C"),
    ]
    txns = [
        (1, ts(2024, 3, 1, 9), 101, "BR1", "CW", None, None, Decimal("2000"), 1),
        (2, ts(2024, 3, 1, 10), 101, "BR1", "cw ", None, None, Decimal("2000"), 1),
        (3, ts(2024, 3, 1, 11), 101, "BR1", "CW", None, None, Decimal("2000"), 1),
        (4, ts(2024, 3, 1, 12), 101, "BR1", "CW", None, None, Decimal("2000"), 1),
        (5, ts(2024, 3, 2, 9), 102, "BR1", "CW", None, None, Decimal("30000"), 1),
        (6, ts(2024, 3, 2, 10), 102, "BR1", "CW", None, None, Decimal("30000"), 1),
        (7, ts(2024, 3, 2, 11), 102, "BR1", "CW", None, None, Decimal("20000"), 1),
        (8, ts(2024, 3, 3, 9), 154, "BR2", "CQD", None, None, Decimal("500"), 1),
        (9, ts(2024, 3, 3, 9), 154, "BR2", "CDW", None, None, Decimal("-500"), 1),
        (10, ts(2023, 8, 31, 9), 154, "BR2", "CQD", 7, ts(2023, 2, 28, 9), Decimal("1"), 1),
        (11, ts(2023, 8, 31, 9), 154, "BR2", "CQD", 8, ts(2023, 2, 28, 8), Decimal("1"), 1),
        (12, ts(2024, 3, 4, 9), 101, "BR1", "CD", None, None, Decimal("200000"), 1),
        (13, ts(2024, 3, 4, 9), 101, "BR1", "CD", None, None, Decimal("50000"), 1),
    ]
    path = f"{scratch}/hand-bank"
    spark.createDataFrame(accounts, TABLES["accounts"]).write.parquet(f"{path}/accounts.parquet")
    spark.createDataFrame(txns, TABLES["txns"]).write.parquet(f"{path}/txns.parquet")
    bank = load_bank(spark, path)

    assert [(x.tno, x.seq) for x in r.excess_withdrawals(bank).collect()] == [(4, 4)]
    pen = r.withdrawal_penalties(bank).collect()
    assert [(x.acid, x.penalty) for x in pen] == [(102, Decimal("300.00"))]
    assert {x.tno for x in r.incomplete_cheques(bank).collect()} == {8}
    assert {x.tno for x in r.invalid_types(bank).collect()} == {9}
    assert {x.tno for x in r.negative_amounts(bank).collect()} == {9}
    # 31 Aug minus six months is 28 Feb at the same time: 09:00 is not stale, 08:00 is.
    assert {x.tno for x in r.stale_cheques(bank).collect()} == {11}
    assert {x.tno for x in r.route_high_value(bank)[0].collect()} == {12}
    repaired = {x.acid: (x.ubal, x.repaired) for x in r.repair_uncleared(bank).collect()}
    assert repaired[168] == (Decimal("1010"), True) and repaired[101][1] is False
    assert {x.acid for x in r.below_minimum(bank).collect()} == set()
    assert {x.acid for x in r.uncleared_below_cleared(bank).collect()} == {168}
