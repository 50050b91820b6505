SELECT DISTINCT account_rk FROM $daily_totals
