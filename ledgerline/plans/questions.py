"""Jobs for the analytical questions."""

from ledgerline.operators import questions as q
from ledgerline.plans.params import bank_job

branch_previous_month = bank_job(q.branch_previous_month)
recent_deposits = bank_job(q.recent_deposits)
heavy_withdrawals = bank_job(q.heavy_withdrawals)
extreme_balances = bank_job(q.extreme_balances)
second_extremes = bank_job(q.second_extremes)
branch_second_value = bank_job(q.branch_second_value)
branch_second_row = bank_job(q.branch_second_row)
top_branch_second_value = bank_job(q.top_branch_second_value)
today_totals = bank_job(q.today_totals)
old_non_deposits = bank_job(q.old_non_deposits)
no_recent_deposits = bank_job(q.no_recent_deposits)
top_product = bank_job(q.top_product)
busiest_product = bank_job(q.busiest_product)
any_rising_month = bank_job(q.any_rising_month)
rising_trend = bank_job(q.rising_trend)
holder_activity = bank_job(q.holder_activity)
repeat_withdrawals = bank_job(q.repeat_withdrawals)
all_txn_types = bank_job(q.all_txn_types)
manager_txns = bank_job(q.manager_txns)
busy_branches = bank_job(q.busy_branches)
busy_regions = bank_job(q.busy_regions)
all_products_holders = bank_job(q.all_products_holders)
aged_accounts = bank_job(q.aged_accounts)
soon_inactive = bank_job(q.soon_inactive)
top_user_today = bank_job(q.top_user_today)
heaviest_day_count = bank_job(q.heaviest_day_count)
heaviest_day_value = bank_job(q.heaviest_day_value)
no_recent_cheques = bank_job(q.no_recent_cheques)
away_same_region = bank_job(q.away_same_region)
away_other_region = bank_job(q.away_other_region)
average_amount = bank_job(q.average_amount)
accounts_by_product_month = bank_job(q.accounts_by_product_month)
accounts_by_product = bank_job(q.accounts_by_product)
accounts_by_month = bank_job(q.accounts_by_month)
accounts_total = bank_job(q.accounts_total)
account_counts_all_levels = bank_job(q.account_counts_all_levels)
branch_daily_cash_flow = bank_job(q.branch_daily_cash_flow)
dormant_accounts = bank_job(q.dormant_accounts)
split_cash_deposits = bank_job(q.split_cash_deposits)
