"""Jobs for statements and loans."""

from ledgerline.operators import loans as lo
from ledgerline.operators import statements as st
from ledgerline.plans.params import bank_job

statement_lines = bank_job(st.statement_lines, all_posted=True)
statement_summary = bank_job(st.statement_summary, all_posted=True)
below_minimum_dates = bank_job(st.below_minimum_dates, all_posted=True)
monthly_balances = bank_job(st.monthly_balances, all_posted=True)
render_statements = bank_job(st.render_statements, all_posted=True)
loan_terms = bank_job(lo.loan_terms)
loan_schedule = bank_job(lo.loan_schedule)
render_loans = bank_job(lo.render_loans)
loan_book = bank_job(lo.loan_book)
