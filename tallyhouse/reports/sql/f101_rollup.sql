SELECT level_name, characteristic, if(level_name = 'side', NULL, chapter) AS chapter,
    if(level_name = 'ledger1', ledger_account[1:3], NULL) AS ledger1_account,
    count(*) AS report_rows,
    sum(balance_in_total)::DECIMAL(23, 0) AS balance_in_total,
    sum(turn_deb_total)::DECIMAL(23, 0) AS turn_deb_total,
    sum(turn_cre_total)::DECIMAL(23, 0) AS turn_cre_total,
    sum(balance_out_total)::DECIMAL(23, 0) AS balance_out_total
FROM (SELECT *, unnest(['ledger1', 'chapter', 'side']) AS level_name FROM $f101_report)
GROUP BY 1, 2, 3, 4
