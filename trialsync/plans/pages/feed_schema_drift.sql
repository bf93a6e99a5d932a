WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS feed_records
    FROM (SELECT feed, fetched_at, unnest(coalesce(data_records, user_records)) AS record
          FROM $parsed_pages WHERE page_status = 'OK')
    WHERE json_type(record) = 'OBJECT'
), fields AS (
    SELECT *, CASE json_type(record, '/' || field_name)
                  WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
                  WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string' ELSE 'number' END AS kind
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM records)
)
SELECT feed, field_name, count(*) AS present_records, count(*) - count(kind) AS null_records,
       feed_records - count(*) AS absent_records,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
       min(fetched_at) AS first_seen
FROM fields
GROUP BY feed, field_name, feed_records
