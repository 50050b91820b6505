WITH clients AS (
    SELECT *, false AS later FROM dm_client
    UNION ALL BY NAME SELECT *, true AS later FROM $dedupe_keep_first),
sums AS (
    SELECT *, false AS later FROM rd_account_balance
    UNION ALL BY NAME SELECT *, true AS later FROM $repair_opening_balances),
holidays AS (
    SELECT effective_from_date, unnest([false, true]) AS later
    FROM rd_loan_holiday WHERE effective_from_date IS NOT NULL),
faulty(check_name, record_rk, effective_date, later) AS (
    SELECT 'duplicate_client', client_rk, effective_from_date, later FROM clients
    QUALIFY row_number() OVER (PARTITION BY later, client_rk, effective_from_date) > 1
    UNION ALL
    SELECT 'opening_break', account_rk, effective_date, later FROM sums s
    WHERE EXISTS (FROM sums eve WHERE eve.later = s.later AND eve.account_rk = s.account_rk
        AND eve.effective_date = s.effective_date - 1 AND eve.account_out_sum <> s.account_in_sum)
    UNION ALL
    SELECT 'deal_date_missing', NULL, effective_from_date, later FROM holidays h
    WHERE NOT EXISTS (FROM rd_deal_info WHERE effective_from_date = h.effective_from_date
        AND (later OR load_date = (SELECT min(load_date) FROM rd_deal_info)))
    UNION ALL
    SELECT 'product_date_missing', NULL, effective_from_date, later FROM holidays h
    WHERE NOT EXISTS (FROM rd_product_info WHERE effective_from_date = h.effective_from_date
        AND (later OR load_date = (SELECT min(load_date) FROM rd_product_info)))
    UNION ALL
    SELECT 'mart_without_product', product_rk, effective_from_date, reloaded
    FROM $loan_mart_states WHERE product_name IS NULL)
SELECT check_name, record_rk, effective_date,
    count(*) FILTER (NOT later) AS faults_before, count(*) FILTER (later) AS faults_after
FROM faulty GROUP BY ALL
