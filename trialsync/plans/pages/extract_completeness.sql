SELECT connector_id, feed, extract_id, count(*) AS page_count,
       count(*) FILTER (page_status <> 'OK') AS failed_pages,
       count(DISTINCT next_page) FILTER (page_status = 'OK' AND NOT next_landed) AS missing_pages,
       bool_or(page_path = '/query') AS has_first_page,
       has_first_page AND failed_pages = 0 AND missing_pages = 0 AS complete
FROM (SELECT *, EXISTS (FROM api_pages o
                        WHERE o.connector_id = p.connector_id AND o.feed = p.feed
                          AND o.extract_id = p.extract_id AND o.page_path = p.next_page)
                    AS next_landed
      FROM $parsed_pages p)
GROUP BY connector_id, feed, extract_id
