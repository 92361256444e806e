WITH spelt AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes
    FROM documents),
placed AS (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM spelt),
windows AS (
    SELECT *, array_to_string(list(byte) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING), '') AS passage
    FROM placed),
repeats AS (
    SELECT doc_id, place, byte,
           len(passage) = 100 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS starts_earlier
    FROM windows),
judged AS (
    SELECT *, bool_or(starts_earlier) OVER (own ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed,
           bool_or(starts_earlier) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_cut
    FROM repeats WINDOW own AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_cut IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
