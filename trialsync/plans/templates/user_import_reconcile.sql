WITH placed AS (
    SELECT row_id, upload_id, (before // 500 + 1)::INTEGER AS batch_no, before % 500 + 1 AS place,
           count(*) OVER (PARTITION BY upload_id, before // 500) AS batch_rows
    FROM (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY row_id) - 1 AS before
          FROM import_rows)
), answers AS (
    SELECT *, CASE WHEN json_type(doc -> 'users') = 'ARRAY' THEN (doc -> 'users')::JSON[] END AS users
    FROM (SELECT *, $body_document AS doc FROM import_calls)
    WHERE NOT $reports_expired_session
    QUALIFY row_number() OVER (PARTITION BY upload_id, batch_no ORDER BY call_id DESC) = 1
)
SELECT row_id, upload_id, batch_no, call_id,
       CASE WHEN call_id IS NULL THEN 'PENDING'
            WHEN http_status IS NULL OR http_status >= 400
                 OR list_contains(json_keys(doc), 'errors') THEN 'FAILED'
            WHEN len(users) IS DISTINCT FROM batch_rows THEN 'UNCONFIRMED'
            WHEN (users[place] ->> 'responseStatus') = 'SUCCESS' THEN 'IMPORTED'
            ELSE 'REFUSED' END AS outcome,
       CASE WHEN outcome = 'REFUSED' THEN users[place] ->> '/errors/0/type' END AS error_type
FROM placed LEFT JOIN answers USING (upload_id, batch_no)
