"""Validation, the posting replay, penalties, amendment chains and the end-to-end runs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from ledgerline.operators import statements as st
from ledgerline.plans import pipelines as jp
from ledgerline.sources.bank import load_bank
from tests.compare import assert_same_rows


def _brute_force_replay(batch_rows, balances, open_acids, seeds_day, seeds_month):
    """Independent replay in plain Python decimals, one account at a time."""
    floor, cw_cap, cd_cap, free, fee, limit = Decimal(1000), 3, 3, 5, Decimal(50), Decimal(50000)

    def day_pen(total):
        return ((total - limit) * Decimal("0.01")).quantize(Decimal("0.01"), ROUND_HALF_UP) if total > limit else Decimal(0)

    by_acct = defaultdict(list)
    for row in batch_rows:
        by_acct[row["acid"]].append(row)
    out = []
    for acid, rows in by_acct.items():
        rows.sort(key=lambda r: (r["dot"] is None, r["dot"] or dt.datetime.min, r["tno"] is None, r["tno"] or 0,
                                 r["txntype"] or "", r["txnamt"] if r["txnamt"] is not None else Decimal(0)))
        cbal, ubal = balances.get(acid, (None, None))
        day_n, day_tot, mon_cd, mon_n = {}, {}, {}, {}
        previous = None
        for r in rows:
            ident = tuple(r[c] for c in ("tno", "dot", "acid", "brid", "txntype", "chqno", "chqdate", "txnamt", "uid"))
            t = (r["txntype"] or "").rstrip().upper()
            verdict, pen = None, Decimal(0)
            if ident == previous:
                verdict = "DUPLICATE"
            previous = ident
            if verdict is None:
                if t not in ("CW", "CD", "CQD"):
                    verdict = "BAD_TYPE"
                elif r["txnamt"] is not None and r["txnamt"] < 0:
                    verdict = "NEGATIVE_AMOUNT"
                elif t == "CQD" and (r["chqno"] is None or r["chqdate"] is None):
                    verdict = "MISSING_CHEQUE"
                elif t == "CQD" and r["stale"]:
                    verdict = "STALE_CHEQUE"
                elif acid not in open_acids:
                    verdict = "INACTIVE_ACCOUNT"
                elif r["dot"] is None:
                    verdict = "MISSING_DATE"
                elif r["txnamt"] is None:
                    verdict = "MISSING_AMOUNT"
            if verdict is None:
                d, m = r["dot"].date(), (r["dot"].year, r["dot"].month)
                day_n.setdefault(d, seeds_day.get((acid, d), (0, Decimal(0)))[0])
                day_tot.setdefault(d, seeds_day.get((acid, d), (0, Decimal(0)))[1])
                mon_cd.setdefault(m, seeds_month.get((acid, m), (0, 0))[0])
                mon_n.setdefault(m, seeds_month.get((acid, m), (0, 0))[1])
                amt = r["txnamt"]
                if t == "CW" and day_n[d] >= cw_cap:
                    verdict = "DAILY_WITHDRAWAL_LIMIT"
                elif t == "CW" and amt > cbal:
                    verdict = "INSUFFICIENT_FUNDS"
                elif t == "CW" and cbal - amt < floor:
                    verdict = "BELOW_MINIMUM_BALANCE"
                elif t == "CD" and mon_cd[m] >= cd_cap:
                    verdict = "MONTHLY_DEPOSIT_LIMIT"
                else:
                    verdict = "ACCEPTED"
                    mon_n[m] += 1
                    if mon_n[m] > free:
                        pen += fee
                    if t == "CW":
                        before = day_pen(day_tot[d])
                        day_n[d] += 1
                        day_tot[d] += amt
                        pen += day_pen(day_tot[d]) - before
                    if t == "CD":
                        mon_cd[m] += 1
                    signed = -amt if t == "CW" else amt
                    cbal = cbal + signed - pen
                    ubal = None if ubal is None else ubal + signed - pen
            out.append((r["tno"], verdict, pen, cbal, ubal))
    return out


def test_monthly_run_closing_identity(spark, sf_dir, duck_sf, scratch):
    out = f"{scratch}/monthly"
    summary = jp.monthly_statement_run(spark, sf_dir, out=out)
    assert_same_rows(summary, duck_sf, st.STATEMENT_SUMMARY_SQL)
    lines = spark.read.parquet(f"{out}/statement_lines.parquet")
    assert_same_rows(lines, duck_sf, st.STATEMENT_LINES_SQL)
    below = spark.read.parquet(f"{out}/below_minimum_dates.parquet")
    assert_same_rows(below, duck_sf, st.BELOW_MINIMUM_DATES_SQL)
    text = spark.read.parquet(f"{out}/statement_text.parquet")
    pages = {(r.acid, r.pages) for r in text.select("acid", "pages").distinct().collect()}
    assert {a for a, _ in pages} == {r.acid for r in summary.select("acid").collect()}
    assert text.groupBy("acid").agg(F.count("*").alias("n"), F.max("pages").alias("p")).filter("n != p").count() == 0


def test_daily_posting_conserves_rows(spark, sf_dir, scratch):
    out = f"{scratch}/posting"
    posted = jp.daily_ledger_posting(spark, sf_dir, out=out)
    batch_rows = spark.read.parquet(f"{sf_dir}/txn_batch.parquet").count()
    assert posted.count() == batch_rows
    assert posted.filter(F.col("tno").isNull()).count() == 0
    accepted = posted.filter(F.col("verdict") == "ACCEPTED").count()
    before, after = load_bank(spark, sf_dir), load_bank(spark, out)
    new = after.txns.select("tno").unionByName(after.high_value_txns.select("tno")).join(before.txns, "tno", "left_anti")
    assert accepted == new.count() == new.distinct().count()
    assert spark.read.parquet(f"{out}/rejected.parquet").count() == batch_rows - accepted
