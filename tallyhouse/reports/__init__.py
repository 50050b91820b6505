"""Drill-down reports on the marts: Form 101, balances, accounts and the loan portfolio."""
