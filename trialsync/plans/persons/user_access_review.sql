WITH lines AS (
    SELECT row_id, lower(trim(user_name, $white_space)) AS user_name,
           trim(study, $white_space) AS study, coalesce(study_role, '') AS study_role, study_access,
           [trim(p, $white_space) FOR p IN string_split(site_access, ',')
            IF trim(p, $white_space) <> ''] AS site_names
    FROM (SELECT row_id, user_name, study, study_role, study_access, site_access FROM import_rows
          UNION ALL
          SELECT NULL, user_name, study, study_role, study_access, site_access
          FROM $person_import_template
          WHERE id NOT IN (SELECT id FROM $current_assignments
                           WHERE state__v = 'inactive_state__v' OR end_date < DATE '2026-01-01'))
), site_lines AS (
    SELECT *, unnest(CASE WHEN len(site_names) > 0 THEN site_names ELSE [''] END) AS site
    FROM lines
    WHERE user_name <> '' AND study <> ''
), granted AS (
    SELECT DISTINCT user_name, study, site, first(study_role) OVER newest AS granted_role
    FROM site_lines
    WHERE row_id IS NOT NULL
    WINDOW newest AS (PARTITION BY user_name, study ORDER BY row_id DESC)
    QUALIFY first(study_access) OVER newest IS DISTINCT FROM 'Disabled'
), due AS (
    SELECT user_name, study, site,
           first(study_role ORDER BY study_role <> 'CDMS Principal Investigator') AS due_role
    FROM site_lines
    WHERE row_id IS NULL
    GROUP BY ALL
)
SELECT user_name, study, site, granted_role, due_role,
       CASE WHEN due_role IS NULL THEN 'NOT_DUE'
            WHEN granted_role IS NULL THEN 'NOT_GRANTED'
            WHEN granted_role <> due_role THEN 'ROLE_DIFFERS'
            ELSE 'OK' END AS finding
FROM granted FULL JOIN due USING (user_name, study, site)
