WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark),
split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
windows AS (
    SELECT id AS item_id, size, array_to_string(words[i:i + size - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 10) AS size FROM split WHERE kind = 'item' AND len(words) > 0),
        generate_series(1, len(words) - size + 1) AS starts(i)),
passages AS (
    SELECT id, size, unnest([{'i': i, 'passage': array_to_string(words[i:i + size - 1], ' ')}
        FOR i IN generate_series(1, len(words) - size + 1)], recursive := true)
    FROM split, (SELECT DISTINCT size FROM windows) WHERE kind = 'document'),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM passages JOIN windows USING (size, passage), generate_series(i, i + size - 1) AS hit(word)
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE kind = 'document'
