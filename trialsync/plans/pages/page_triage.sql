SELECT page_id, feed, page_status, record_count,
       CASE WHEN page_status <> 'OK' THEN left(body, 200) END AS excerpt
FROM $parsed_pages
