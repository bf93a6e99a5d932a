-- Every landed page with its status, its link and its number of records.
SELECT *,
       CASE WHEN http_status IS NULL THEN 'NETWORK_ERROR'
            WHEN $session_expired THEN 'SESSION_EXPIRED'
            WHEN http_status <> 200 THEN 'HTTP_ERROR'
            WHEN doc IS NULL THEN 'BAD_BODY'
            WHEN list_contains(json_keys(doc), 'errors') THEN 'API_ERROR'
            ELSE 'OK' END AS page_status,
       nullif(json_extract_string(doc, '/responseDetails/next_page'), '') AS next_page,
       try_cast((doc -> 'data') AS JSON[]) AS data_records,
       try_cast((doc -> 'users') AS JSON[]) AS user_records,
       (CASE WHEN page_status = 'OK' THEN coalesce(len(data_records), len(user_records), 0)
             ELSE 0 END)::INTEGER AS record_count
FROM (SELECT *, $body_document AS doc FROM api_pages)
