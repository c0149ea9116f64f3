"""Round trips: the printable statements and loan schedules, parsed back, give the statement lines,
summaries and schedules they were printed from."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from ledgerline.operators import loans as lo
from ledgerline.operators import statements as st
from ledgerline.sources.bank import load_bank

AS_OF = "2024-01-31 18:00:00"
CENT = Decimal("0.01")


def _cents(value) -> Decimal:
    return Decimal(value).quantize(CENT, ROUND_HALF_UP)


def test_statement_pages_round_trip(spark, sf_dir):
    bank = load_bank(spark, sf_dir)
    printed = st.render_statements(bank, AS_OF, lines_per_page=7).cache()
    pages = printed.collect()
    by_acct: dict[int, list] = {}
    for p in pages:
        by_acct.setdefault(p.acid, []).append(p)
    printed_lines, printed_counts = Counter(), {}
    for acid, parts in by_acct.items():
        parts.sort(key=lambda p: p.page)
        assert [p.page for p in parts] == list(range(1, parts[0].pages + 1))
        text = "\n".join(p.text for p in parts)
        for row in text.splitlines():
            fields = row.split()
            if len(fields) == 6 and fields[0].isdigit():
                line_no, when, kind, chq, amount, running = fields
                when = dt.date.fromisoformat(when)
                printed_lines[(acid, int(line_no), when, kind, int(chq), Decimal(amount), Decimal(running))] += 1
            if row.startswith("Entries: "):
                printed_counts[acid] = int(row.split()[1].rstrip(","))
        assert sum(len(p.text.splitlines()) > 0 for p in parts) == len(parts)
    lines = st.statement_lines(bank, AS_OF).collect()
    expected = Counter(
        (r.acid, r.line_no, r.dot.date(), r.txntype, r.chqno, _cents(r.txnamt), _cents(r.running_balance))
        for r in lines if r.running_balance is not None
    )
    assert printed_lines == expected
    summary = {r.acid: r.txn_count for r in st.statement_summary(bank, AS_OF).collect()}
    assert printed_counts == summary
    longest = max(by_acct.values(), key=len)
    assert list(st.printed_statement(printed, longest[0].acid)) == [p.text for p in longest]


def test_loan_text_round_trip(spark, sf_dir):
    bank = load_bank(spark, sf_dir)
    printed = Counter()
    totals = {}
    for r in lo.render_loans(bank).collect():
        for row in r.text.splitlines():
            fields = row.split()
            if len(fields) == 3 and fields[0].isdigit():
                month_no, when, amount = fields
                when = dt.date.fromisoformat(when)
                printed[(r.loan_id, int(month_no), when, Decimal(amount))] += 1
            if row.startswith("To repay in all: "):
                totals[r.loan_id] = Decimal(row.rsplit(" ", 1)[1])
    schedule = Counter((s.loan_id, s.month_no, s.due_ts.date(), s.amount) for s in lo.loan_schedule(bank).collect())
    assert printed == schedule
    assert totals == {t.loan_id: _cents(t.total) for t in lo.loan_terms(bank).collect()}


def test_loan_plans_are_not_joined(spark, sf_dir):
    """Plans grow to many times the size of their loans, so a join might send all of them to the driver."""
    plan = lo.render_loans(load_bank(spark, sf_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "collect_list" not in plan


def test_loan_plans_are_printed_by_all_tasks(spark, sf_dir):
    bank = load_bank(spark, sf_dir)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for plans in (lo.render_loans(bank), lo.loan_schedule(bank)):
        assert plans.rdd.getNumPartitions() == tasks


def test_plans_are_not_broadcast_when_joined(spark, sf_dir):
    bank = load_bank(spark, sf_dir)
    for plans in (lo.render_loans(bank), lo.loan_schedule(bank)):
        joined = bank.loans.select("loan_id", "principal").join(plans, "loan_id", "left")
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
