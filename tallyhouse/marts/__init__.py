"""Data marts: turnover, balances, Form 101, loan holidays and balance turnover.

Each mart is built by a pure DataFrame transformation. The jobs that write the marts and log each
run are in `jobs`.
"""
