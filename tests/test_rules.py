"""Integrity rules, table changes and reports against their DuckDB restatements."""

from __future__ import annotations

import pytest

from ledgerline.operators import changes as c
from ledgerline.operators import loans as lo
from ledgerline.operators import rules as r
from ledgerline.operators import statements as st
from ledgerline.plans import changes as jc
from ledgerline.plans import reports as jrep
from ledgerline.plans import rules as jr
from tests.compare import assert_same_rows, assert_schema

TXN = ("tno bigint, dot timestamp_ntz, acid bigint, brid string, txntype string, chqno bigint, "
       "chqdate timestamp_ntz, txnamt decimal(19,4), uid bigint")

CASES = {
    "duplicate_keys": (jr.duplicate_keys, r.DUPLICATE_KEYS_SQL, "entity string, key_value string, n bigint"),
    "default_dates": (jr.default_dates, r.DEFAULT_DATES_SQL, TXN + ", defaulted boolean"),
    "stale_cheques": (jr.stale_cheques, r.STALE_CHEQUES_SQL,
                      "tno bigint, acid bigint, dot timestamp_ntz, chqdate timestamp_ntz"),
    "inactive_account_txns": (jr.inactive_account_txns, r.INACTIVE_ACCOUNT_SQL,
                              "tno bigint, acid bigint, status string"),
    "insufficient_funds": (jr.insufficient_funds, r.INSUFFICIENT_FUNDS_SQL,
                           "tno bigint, dot timestamp_ntz, acid bigint, txntype string, "
                           "txnamt decimal(19,4), cbal decimal(19,4)"),
    "excessive_amendments": (jr.excessive_amendments, r.EXCESSIVE_AMENDMENTS_SQL,
                             "change_id bigint, tno bigint, uid bigint, old_amt decimal(19,4), "
                             "new_amt decimal(19,4)"),
    "excess_withdrawals": (jr.excess_withdrawals, r.EXCESS_WITHDRAWALS_SQL,
                           "tno bigint, acid bigint, day date, seq int"),
    "excess_deposits": (jr.excess_deposits, r.EXCESS_DEPOSITS_SQL,
                        "tno bigint, acid bigint, month date, seq int"),
    "incomplete_cheques": (jr.incomplete_cheques, r.INCOMPLETE_CHEQUES_SQL,
                           "tno bigint, acid bigint, missing_chqno boolean, missing_chqdate boolean"),
    "orphans": (jr.orphans, r.ORPHANS_SQL, "relation string, child_key string, missing string"),
    "negative_amounts": (jr.negative_amounts, r.NEGATIVE_AMOUNTS_SQL,
                         "tno bigint, acid bigint, txnamt decimal(19,4)"),
    "invalid_types": (jr.invalid_types, r.INVALID_TYPES_SQL, "tno bigint, txntype string"),
    "uncleared_below_cleared": (jr.uncleared_below_cleared, r.UNCLEARED_BELOW_CLEARED_SQL,
                                "acid bigint, cbal decimal(19,4), ubal decimal(19,4)"),
    "repair_uncleared": (jr.repair_uncleared, r.REPAIR_UNCLEARED_SQL,
                         "acid bigint, cbal decimal(19,4), ubal decimal(19,4), repaired boolean"),
    "below_minimum": (jr.below_minimum, r.BELOW_MINIMUM_SQL, "acid bigint, pid string, cbal decimal(19,4)"),
    "post_balances": (jr.post_balances, r.POST_BALANCES_SQL,
                      "acid bigint, cbal decimal(38,4), ubal decimal(38,4), posted bigint"),
    "minimum_balance_breaches": (jr.minimum_balance_breaches, r.MINIMUM_BALANCE_SQL,
                                 "tno bigint, dot timestamp_ntz, acid bigint, txnamt decimal(19,4), "
                                 "cbal decimal(19,4)"),
    "count_penalties": (jr.count_penalties, r.COUNT_PENALTIES_SQL,
                        "acid bigint, month date, txn_count bigint, penalty decimal(18,2)"),
    "withdrawal_penalties": (jr.withdrawal_penalties, r.WITHDRAWAL_PENALTIES_SQL,
                             "acid bigint, day date, cw_total decimal(38,4), penalty decimal(18,2)"),
    "route_high_value": (jr.route_high_value, r.HIGH_VALUE_SQL, TXN),
    "change_status": (jr.change_status, r.CHANGE_STATUS_SQL,
                      "acid bigint, old_status string, requested string, outcome string, new_status string"),
    "update_amounts": (jc.update_amounts, c.UPDATE_AMOUNTS_SQL, TXN + ", amended boolean"),
    "delete_amended": (jc.delete_amended, c.DELETE_AMENDED_SQL, TXN),
    "statement_lines": (jrep.statement_lines, st.STATEMENT_LINES_SQL,
                        "acid bigint, line_no int, dot timestamp_ntz, txntype string, chqno bigint, "
                        "txnamt decimal(19,4), running_balance decimal(38,4)"),
    "statement_summary": (jrep.statement_summary, st.STATEMENT_SUMMARY_SQL,
                          "acid bigint, pid string, brid string, name string, cbal decimal(19,4), "
                          "period_start date, period_end date, opening_balance decimal(38,4), "
                          "txn_count bigint, cd_count bigint, cw_count bigint, cqd_count bigint, "
                          "closing_balance decimal(38,4)"),
    "below_minimum_dates": (jrep.below_minimum_dates, st.BELOW_MINIMUM_DATES_SQL, "acid bigint, day date"),
    "loan_terms": (jrep.loan_terms, lo.LOAN_TERMS_SQL,
                   "loan_id bigint, principal decimal(19,4), interest decimal(38,4), "
                   "total decimal(38,4), instalment decimal(38,2)"),
    "loan_schedule": (jrep.loan_schedule, lo.LOAN_SCHEDULE_SQL,
                      "loan_id bigint, month_no int, due_ts timestamp_ntz, amount decimal(38,2)"),
    "loan_book": (jrep.loan_book, lo.LOAN_BOOK_SQL,
                  "loan_id bigint, scheduled boolean, reason string, interest decimal(38,4), "
                  "total decimal(38,4), instalment decimal(38,2), n_instalments int"),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, duck_sf, name):
    job, sql, schema = CASES[name]
    df = job(spark, sf_dir)
    assert_schema(df, schema)
    assert_same_rows(df, duck_sf, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    job, sql, _ = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)
