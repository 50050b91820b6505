WITH old_rows AS (SELECT * EXCLUDE (reloaded) FROM $loan_mart_states WHERE NOT reloaded),
new_rows AS (SELECT * EXCLUDE (reloaded) FROM $loan_mart_states WHERE reloaded),
tagged AS (
    SELECT 'before' AS tag, * FROM old_rows
    UNION ALL SELECT 'after', * FROM new_rows
    UNION ALL SELECT 'added', * FROM (FROM new_rows EXCEPT ALL FROM old_rows)
    UNION ALL SELECT 'removed', * FROM (FROM old_rows EXCEPT ALL FROM new_rows))
SELECT deal_effective_date,
    count(*) FILTER (tag = 'before') AS rows_before, count(*) FILTER (tag = 'after') AS rows_after,
    count(*) FILTER (tag = 'added') AS rows_added, count(*) FILTER (tag = 'removed') AS rows_removed
FROM tagged GROUP BY deal_effective_date
