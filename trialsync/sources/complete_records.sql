-- The objects in the data arrays of complete extracts.
SELECT *
FROM (SELECT connector_id, feed, extract_id, page_id, unnest(data_records) AS record,
             generate_subscripts(data_records, 1)::INTEGER AS record_no
      FROM $complete_pages)
WHERE json_type(record) = 'OBJECT'
