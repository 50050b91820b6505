-- Cut the calendar wherever a version starts or ends, describe each piece, and join equal pieces.
WITH cuts AS (
    SELECT DISTINCT account_rk, unnest([data_actual_date, data_actual_end_date + 1]) AS starts
    FROM $stored_accounts),
pieces AS (
    SELECT *, lead(starts) OVER (PARTITION BY account_rk ORDER BY starts) - 1 AS ends FROM cuts),
described AS (
    SELECT p.*, account_number, char_type, currency_rk, currency_code
    FROM pieces p JOIN $stored_accounts a ON a.account_rk = p.account_rk
        AND starts BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY row_number()
        OVER (PARTITION BY p.account_rk, starts ORDER BY data_actual_date DESC) = 1),
marked AS (
    SELECT *, lag(ends) OVER (
        PARTITION BY account_rk, account_number, char_type, currency_rk, currency_code
        ORDER BY starts) IS DISTINCT FROM starts - 1 AS opens
    FROM described),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY account_rk ORDER BY starts) AS run FROM marked)
SELECT account_rk, min(starts) AS data_actual_date, max(ends) AS data_actual_end_date,
    account_number, char_type, currency_rk, currency_code
FROM numbered GROUP BY account_rk, run, account_number, char_type, currency_rk, currency_code
