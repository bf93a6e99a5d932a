-- Every recorded call once, with what its response says.
SELECT *,
       $session_expired AS session_expired,
       coalesce(CASE WHEN http_status = 200 THEN json_array_length(doc -> 'study_masters') END,
                0)::INTEGER AS match_count
FROM (SELECT *, $body_document AS doc FROM (SELECT DISTINCT * FROM create_calls))
