WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, encode(coalesce(text, '')) AS bytes,
        octet_length(bytes) AS n_bytes
    FROM documents),
places AS (SELECT *, unnest(range(1, n_bytes + 1)) AS place FROM docs),
windows AS (
    SELECT doc, place, hex(bytes[place:place]) AS byte,
        place + 199 <= n_bytes AND count(*) OVER (PARTITION BY md5(bytes[place:place + 199])) > 1
            AS repeats
    FROM places),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 199 PRECEDING) AS removed
    FROM windows),
totals AS (
    SELECT doc, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM (SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc ORDER BY place) AS opens
          FROM marked)
    GROUP BY doc)
SELECT doc_id, n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
    sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM docs LEFT JOIN totals USING (doc)
