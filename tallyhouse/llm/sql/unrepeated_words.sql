WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc, doc_id, unnest(range(1, len(words) - 48)) AS start,
        unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)])
            AS passage
    FROM docs),
repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc, unnest(range(start, start + 50)) AS place FROM repeats),
kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN removed USING (doc, place) GROUP BY doc)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
