SELECT * EXCLUDE (reloaded, deal_effective_date) FROM $loan_mart_states WHERE reloaded
