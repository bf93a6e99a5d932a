SELECT c.call_id, c.file_id, c.study_master_name, v.call_id AS verify_call_id,
       CASE WHEN c.session_expired OR v.session_expired THEN 'SESSION_EXPIRED'
            WHEN v.call_id IS NULL THEN 'UNCONFIRMED'
            WHEN v.match_count > 0 THEN 'VERIFIED'
            WHEN c.http_status = 200 THEN 'Created but not found'
            ELSE 'Creation request failed' END AS outcome
FROM $parsed_calls c
LEFT JOIN $parsed_calls v
    ON v.call_kind = 'verify' AND v.file_id = c.file_id AND v.study_master_name = c.study_master_name
   AND v.called_at BETWEEN c.called_at AND c.called_at + INTERVAL 60 SECOND
WHERE c.call_kind = 'create'
QUALIFY row_number() OVER (PARTITION BY c.call_id ORDER BY v.call_id) = 1
