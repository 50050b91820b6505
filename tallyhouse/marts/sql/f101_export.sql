WITH fields AS (
    SELECT * REPLACE (
        if(regexp_matches(chapter, '[,"\r\n]'), '"' || replace(chapter, '"', '""') || '"',
           coalesce(chapter, '')) AS chapter,
        if(regexp_matches(characteristic, '[,"\r\n]'),
           '"' || replace(characteristic, '"', '""') || '"', characteristic) AS characteristic)
    FROM $f101_report)
SELECT concat_ws(',', from_date, to_date, chapter, ledger_account, characteristic,
                 balance_in_rub, '', balance_in_val, '', balance_in_total, '',
                 turn_deb_rub, '', turn_deb_val, '', turn_deb_total, '',
                 turn_cre_rub, '', turn_cre_val, '', turn_cre_total, '',
                 balance_out_rub, '', balance_out_val, '', balance_out_total, '') AS line,
    false AS is_header
FROM fields
UNION ALL
SELECT 'from_date,to_date,chapter,ledger_account,characteristic,'
    || string_agg(format('{0}_{1},r_{0}_{1}', measure, split), ',' ORDER BY m, s), true
FROM (VALUES (1, 'balance_in'), (2, 'turn_deb'), (3, 'turn_cre'), (4, 'balance_out')) a(m, measure),
    (VALUES (1, 'rub'), (2, 'val'), (3, 'total')) b(s, split)
