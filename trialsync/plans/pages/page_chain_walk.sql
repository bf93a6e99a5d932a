WITH RECURSIVE pages AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY connector_id, feed, extract_id) AS chain,
           extract_id, page_id, page_path, page_status, next_page, record_count
    FROM $parsed_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY connector_id, feed, extract_id, page_path)
), walk AS (
    SELECT *, [page_id] AS visited, 0::BIGINT AS records_before
    FROM pages
    WHERE page_path = '/query' AND page_status = 'OK'
    UNION ALL
    SELECT p.*, list_append(w.visited, p.page_id), w.records_before + w.record_count
    FROM walk w JOIN pages p ON p.chain = w.chain AND p.page_path = w.next_page
    WHERE p.page_status = 'OK' AND NOT list_contains(w.visited, p.page_id)
), ends AS (
    SELECT w.chain,
           CASE WHEN w.next_page IS NULL THEN 'DONE'
                WHEN p.page_id IS NULL THEN 'MISSING'
                WHEN p.page_status = 'OK' THEN 'LOOP'
                ELSE p.page_status END AS chain_end
    FROM walk w LEFT JOIN pages p ON p.chain = w.chain AND p.page_path = w.next_page
    QUALIFY row_number() OVER (PARTITION BY w.chain ORDER BY len(w.visited) DESC) = 1
)
SELECT page_id, extract_id, len(visited)::INTEGER AS chain_position, records_before, chain_end,
       chain_end NOT IN ('SESSION_EXPIRED', 'NETWORK_ERROR', 'BAD_BODY') AS usable
FROM walk JOIN ends USING (chain)
