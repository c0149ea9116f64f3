"""Jobs for the standing views."""

from ledgerline.operators import views as v
from ledgerline.plans.params import bank_job

account_details = bank_job(v.account_details)
account_txn_summary = bank_job(v.account_txn_summary)
branch_product_balance = bank_job(v.branch_product_balance)
customer_account_count = bank_job(v.customer_account_count)
month_type_account_totals = bank_job(v.month_type_account_totals)
