-- Every account passes the smallest key that it has heard of to its neighbours.
WITH RECURSIVE links AS (
    SELECT debet_account_rk AS src, credit_account_rk AS dst FROM $stored_postings
    UNION SELECT credit_account_rk, debet_account_rk FROM $stored_postings),
heard(account_rk, group_rk) USING KEY (account_rk) AS (
    SELECT DISTINCT src, src FROM links
    UNION ALL
    SELECT dst, min(sender.group_rk)
    FROM heard sender JOIN links ON src = sender.account_rk
    JOIN recurring.heard receiver ON receiver.account_rk = dst
    WHERE sender.group_rk < receiver.group_rk GROUP BY dst)
SELECT *, count(*) OVER (PARTITION BY group_rk) AS group_size FROM heard
