SELECT page_id, record_no,
       coalesce(record ->> 'email__clin', '') AS user_name,
       coalesce(record ->> 'last_name__v', '') AS last_name,
       coalesce(record ->> 'first_name__v', '') AS first_name,
       coalesce(record ->> 'start_date__clin', '') AS activation_date,
       coalesce(record ->> '/study__clinr.name__v', '') AS study,
       coalesce(record ->> '/site__clinr.name__v', '') AS site_access,
       $mapped_role AS study_role
FROM (SELECT *, record ->> '/team_role__vr.name__v' AS team_role FROM $complete_records)
WHERE feed = 'person_changes'
