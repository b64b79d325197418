-- Every window of every item, looked for at every word of every document.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts WHERE doc_id IS NOT NULL
), places AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), windows AS (
    SELECT item_id, words[start:start + 9] AS content
    FROM texts, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts (start)
    WHERE doc_id IS NULL AND len(words) > 0
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(content))) AS hit
    FROM places JOIN windows ON ahead[1] = content[1] AND ahead[1:len(content)] = content
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
