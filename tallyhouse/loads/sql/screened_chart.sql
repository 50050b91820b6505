-- Every delivered version of a ledger account, with what the load does to it.
WITH parsed AS (
    SELECT load_date, ledger_account,
        {'chapter': nullif(chapter, ''), 'chapter_name': nullif(chapter_name, ''),
         'section_number': section_number, 'section_name': nullif(section_name, ''),
         'subsection_name': nullif(subsection_name, ''), 'ledger1_account': ledger1_account,
         'ledger1_account_name': nullif(ledger1_account_name, ''),
         'ledger_account': ledger_account,
         'ledger_account_name': nullif(ledger_account_name, ''),
         'characteristic': nullif(characteristic, '')} AS attributes,
        CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date NOT LIKE '0000%'
             THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS starts,
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date NOT LIKE '0000%'
             THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS ends,
        ledger_account IS NULL OR coalesce(start_date, '') = '' AS dropped,
        (dropped OR starts IS NULL OR (end_date <> '' AND ends IS NULL)
         OR length(chapter) > 1 OR length(chapter_name) > 16 OR length(section_name) > 22
         OR length(subsection_name) > 21 OR length(ledger1_account_name) > 47
         OR length(ledger_account_name) > 153 OR length(characteristic) > 1) IS NOT TRUE AS sound
    FROM md_ledger_account_s)
SELECT load_date, attributes.*, starts AS start_date, ends AS end_date,
    sound,
    CASE WHEN dropped THEN 'dropped'
         WHEN NOT sound THEN 'rejected'
         WHEN count(DISTINCT (ends, attributes))
              OVER (PARTITION BY sound, load_date, starts, parsed.ledger_account) > 1
                  THEN 'rejected'
         ELSE 'stored' END AS outcome
FROM parsed
