SELECT change_id, id, coalesce(email__clin, '') AS user_name,
       coalesce(start_date__clin, '') AS activation_date, coalesce(study, '') AS study,
       coalesce(site, '') AS site_access, study_role
FROM $site_staff_changes
