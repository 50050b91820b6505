WITH keys AS (
    SELECT load_date, on_date, account_rk, count(*) AS copies
    FROM $screened_balances WHERE outcome <> 'dropped' AND on_date IS NOT NULL GROUP BY ALL),
verdicts AS (
    SELECT load_date, count(*) AS rows_read,
        count(*) FILTER (outcome = 'dropped') AS rows_dropped,
        count(*) FILTER (outcome <> 'dropped' AND on_date IS NULL) AS bad_dates,
        (SELECT count(*) FROM keys k WHERE k.load_date = j.load_date AND copies > 1)
            AS repeated_keys
    FROM $screened_balances j GROUP BY load_date),
decided AS (SELECT *, bad_dates = 0 AND repeated_keys = 0 AS accepted FROM verdicts)
SELECT *, (SELECT count(DISTINCT (k.on_date, k.account_rk))
           FROM keys k JOIN decided earlier USING (load_date)
           WHERE earlier.accepted AND earlier.load_date <= d.load_date) AS rows_stored
FROM decided d
