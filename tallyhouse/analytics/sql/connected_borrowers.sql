WITH RECURSIVE parties AS (
    SELECT DISTINCT client_rk, agreement_rk FROM rd_deal_info WHERE client_rk IS NOT NULL),
heard(client_rk, group_rk) USING KEY (client_rk) AS (
    SELECT DISTINCT client_rk, client_rk FROM parties
    UNION ALL
    SELECT receiver.client_rk, min(offers.group_rk)
    FROM (SELECT agreement_rk, min(group_rk) AS group_rk
          FROM heard JOIN parties USING (client_rk) GROUP BY agreement_rk) offers
    JOIN parties USING (agreement_rk)
    JOIN recurring.heard receiver ON receiver.client_rk = parties.client_rk
    WHERE offers.group_rk < receiver.group_rk GROUP BY receiver.client_rk),
sizes AS (
    SELECT group_rk, count(DISTINCT client_rk) AS group_clients,
        count(DISTINCT deal_rk) AS group_deals
    FROM heard JOIN rd_deal_info USING (client_rk) GROUP BY group_rk)
SELECT * FROM heard JOIN sizes USING (group_rk)
