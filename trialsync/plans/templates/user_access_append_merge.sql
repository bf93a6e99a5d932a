SELECT user_name, study,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(site_names)))), ','), '')
           AS site_access,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(countries)))), ','), '')
           AS country_access,
       coalesce(last(study_role ORDER BY row_id), '') AS study_role,
       coalesce(last(study_access ORDER BY row_id), '') AS study_access,
       max(row_id) AS last_row_id
FROM (SELECT row_id, study_role, study_access, trim(user_name, $white_space) AS user_name,
             trim(study, $white_space) AS study,
             [nullif(trim(p, $white_space), '') FOR p IN string_split(site_access, ',')]
                 AS site_names,
             [nullif(trim(p, $white_space), '') FOR p IN string_split(country_access, ',')]
                 AS countries
      FROM import_rows)
WHERE user_name <> '' AND study <> ''
GROUP BY user_name, study
