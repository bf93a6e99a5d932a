SELECT call_id, study_master_name,
       CASE WHEN http_status IS NULL THEN 'NETWORK_ERROR'
            WHEN session_expired THEN 'SESSION_EXPIRED'
            WHEN http_status <> 200 THEN 'HTTP ' || http_status
            WHEN doc IS NULL THEN 'BAD_BODY' END AS lookup_error,
       match_count, match_count > 0 AS found,
       EXISTS (FROM cdms_studies WHERE name__v = study_master_name) AS in_registry
FROM $parsed_calls
WHERE call_kind = 'verify'
