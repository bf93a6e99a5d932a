WITH attempts AS (
    SELECT study_master_name AS study, count(DISTINCT call_id) AS calls,
           max(called_at) AS last_attempt_at, last(http_status ORDER BY call_id) AS last_status
    FROM create_calls WHERE call_kind = 'create' GROUP BY study
)
SELECT id, study, coalesce(calls, 0) AS create_attempts, last_attempt_at,
       CASE WHEN study = '' OR coalesce(trim(global_id__sys, $white_space), '') = '' THEN 'INVALID'
            WHEN study IN (SELECT name__v FROM cdms_studies) THEN 'REGISTERED'
            WHEN calls IS NULL THEN 'NOT_SENT'
            WHEN last_status = 200 THEN 'CREATED_NOT_FOUND' ELSE 'REQUEST_FAILED' END AS stage
FROM (SELECT id, global_id__sys, coalesce(trim(name__v, $white_space), '') AS study
      FROM $classified_studies WHERE awaits_cdms)
LEFT JOIN attempts USING (study)
