SELECT user_name, study, count(*) AS assignment_count, count(DISTINCT site) AS site_count,
       coalesce(string_agg(DISTINCT site, ',' ORDER BY site), '') AS site_access,
       CASE WHEN count(DISTINCT study_role) = 1 THEN min(study_role) END AS study_role,
       coalesce(bool_or(site LIKE '%,%'), false) AS unsafe_site_name
FROM (SELECT lower(trim(user_name, $white_space)) AS user_name, trim(study, $white_space) AS study,
             nullif(trim(site_access, $white_space), '') AS site, study_role
      FROM $person_import_template)
WHERE user_name <> '' AND study <> ''
GROUP BY user_name, study
