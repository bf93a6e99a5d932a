-- The pages of complete extracts.
SELECT pages.*
FROM $parsed_pages pages
JOIN $extract_completeness USING (connector_id, feed, extract_id)
WHERE complete
