"""Views and analytical questions against their DuckDB restatements, on the regular and the odd data."""

from __future__ import annotations

import pytest

from ledgerline.operators import questions as q
from ledgerline.operators import views as v
from ledgerline.plans import questions as jq
from ledgerline.plans import views as jv
from tests.compare import assert_same_rows, assert_schema

TXN = ("tno bigint, dot timestamp_ntz, acid bigint, brid string, txntype string, chqno bigint, "
       "chqdate timestamp_ntz, txnamt decimal(19,4), uid bigint")
HOLDER = "acid bigint, name string, address string, brid string, cbal decimal(19,4)"

CASES = {
    "account_details": (jv.account_details, v.ACCOUNT_DETAILS_SQL, "acid bigint, name string, address string"),
    "account_txn_summary": (jv.account_txn_summary, v.ACCOUNT_TXN_SUMMARY_SQL,
                            "acid bigint, name string, last_dot timestamp_ntz, txn_count bigint"),
    "branch_product_balance": (jv.branch_product_balance, v.BRANCH_PRODUCT_BALANCE_SQL,
                               "brid string, pid string, total_ubal decimal(38,4)"),
    "customer_account_count": (jv.customer_account_count, v.CUSTOMER_ACCOUNT_COUNT_SQL,
                               "name string, accounts bigint"),
    "month_type_account_totals": (jv.month_type_account_totals, v.MONTH_TYPE_ACCOUNT_SQL,
                                  "txntype string, acid bigint, total decimal(38,4)"),
    "branch_previous_month": (jq.branch_previous_month, q.BRANCH_PREVIOUS_MONTH_SQL, TXN),
    "recent_deposits": (jq.recent_deposits, q.RECENT_DEPOSITS_SQL, "brid string, total decimal(38,4)"),
    "heavy_withdrawals": (jq.heavy_withdrawals, q.HEAVY_WITHDRAWALS_SQL, "brid string, total decimal(38,4)"),
    "extreme_balances": (jq.extreme_balances, q.EXTREME_BALANCES_SQL, HOLDER),
    "second_extremes": (jq.second_extremes, q.SECOND_EXTREMES_SQL, "side string, " + HOLDER),
    "branch_second_value": (jq.branch_second_value, q.BRANCH_SECOND_VALUE_SQL, HOLDER),
    "branch_second_row": (jq.branch_second_row, q.BRANCH_SECOND_ROW_SQL,
                          "brid string, acid bigint, name string, address string, cbal decimal(19,4)"),
    "top_branch_second_value": (jq.top_branch_second_value, q.TOP_BRANCH_SECOND_VALUE_SQL, HOLDER),
    "today_totals": (jq.today_totals, q.TODAY_TOTALS_SQL, "txntype string, brid string, total decimal(38,4)"),
    "old_non_deposits": (jq.old_non_deposits, q.OLD_NON_DEPOSITS_SQL,
                         "name string, address string, txntype string"),
    "no_recent_deposits": (jq.no_recent_deposits, q.NO_RECENT_DEPOSITS_SQL,
                           "acid bigint, name string, address string"),
    "top_product": (jq.top_product, q.TOP_PRODUCT_SQL, "pid string, accounts bigint"),
    "busiest_product": (jq.busiest_product, q.BUSIEST_PRODUCT_SQL, "pid string, pname string, avg_txns bigint"),
    "any_rising_month": (jq.any_rising_month, q.ANY_RISING_MONTH_SQL, "pid string, pname string"),
    "rising_trend": (jq.rising_trend, q.RISING_TREND_SQL, "pid string, pname string, slope double"),
    "holder_activity": (jq.holder_activity, q.HOLDER_ACTIVITY_SQL, "name string, txn_count bigint"),
    "repeat_withdrawals": (jq.repeat_withdrawals, q.REPEAT_WITHDRAWALS_SQL,
                           "name string, acid bigint, total decimal(38,4)"),
    "all_txn_types": (jq.all_txn_types, q.ALL_TXN_TYPES_SQL, "name string, acid bigint, total decimal(38,4)"),
    "manager_txns": (jq.manager_txns, q.MANAGER_TXNS_SQL, "txn_count bigint"),
    "busy_branches": (jq.busy_branches, q.BUSY_BRANCHES_SQL, "rname string, brid string, txn_count bigint"),
    "busy_regions": (jq.busy_regions, q.BUSY_REGIONS_SQL, "rname string, brid string, txn_count bigint"),
    "all_products_holders": (jq.all_products_holders, q.ALL_PRODUCTS_SQL, "name string"),
    "aged_accounts": (jq.aged_accounts, q.AGED_ACCOUNTS_SQL,
                      "acid bigint, name string, address string, brid string, pid string"),
    "soon_inactive": (jq.soon_inactive, q.SOON_INACTIVE_SQL,
                      "acid bigint, name string, address string, brid string, pid string, "
                      "last_active timestamp_ntz"),
    "top_user_today": (jq.top_user_today, q.TOP_USER_TODAY_SQL, "uid bigint, txn_count bigint"),
    "heaviest_day_count": (jq.heaviest_day_count, q.HEAVIEST_DAY_COUNT_SQL, "day date, txn_count bigint"),
    "heaviest_day_value": (jq.heaviest_day_value, q.HEAVIEST_DAY_VALUE_SQL, "day date, total decimal(38,4)"),
    "no_recent_cheques": (jq.no_recent_cheques, q.NO_RECENT_CHEQUES_SQL, "name string, acid bigint"),
    "away_same_region": (jq.away_same_region, q.AWAY_SAME_REGION_SQL,
                         TXN + ", home_brid string, name string"),
    "away_other_region": (jq.away_other_region, q.AWAY_OTHER_REGION_SQL,
                          TXN + ", home_brid string, name string"),
    "average_amount": (jq.average_amount, q.AVERAGE_AMOUNT_SQL, "txntype string, avg_amount decimal(19,4)"),
    "accounts_by_product_month": (jq.accounts_by_product_month, q.ACCOUNTS_BY_PRODUCT_MONTH_SQL,
                                  "pid string, year int, month int, accounts bigint"),
    "accounts_by_product": (jq.accounts_by_product, q.ACCOUNTS_BY_PRODUCT_SQL, "pid string, accounts bigint"),
    "accounts_by_month": (jq.accounts_by_month, q.ACCOUNTS_BY_MONTH_SQL,
                          "year int, month int, accounts bigint"),
    "accounts_total": (jq.accounts_total, q.ACCOUNTS_TOTAL_SQL, "accounts bigint"),
    "account_counts_all_levels": (jq.account_counts_all_levels, q.ACCOUNT_COUNTS_ALL_LEVELS_SQL,
                                  "level string, pid string, year int, month int, accounts bigint"),
    "branch_daily_cash_flow": (jq.branch_daily_cash_flow, q.BRANCH_DAILY_CASH_FLOW_SQL,
                               "brid string, day date, cd_count bigint, cd_total decimal(38,4), "
                               "cw_count bigint, cw_total decimal(38,4), cqd_count bigint, "
                               "cqd_total decimal(38,4), net_inflow decimal(38,4)"),
    "dormant_accounts": (jq.dormant_accounts, q.DORMANT_ACCOUNTS_SQL,
                         "acid bigint, name string, brid string, pid string, last_active timestamp_ntz, "
                         "idle_months int"),
    "split_cash_deposits": (jq.split_cash_deposits, q.SPLIT_CASH_DEPOSITS_SQL,
                            "name string, day date, deposits bigint, accounts bigint, branches bigint, "
                            "total decimal(38,4)"),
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
