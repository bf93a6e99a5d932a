WITH lines AS (
    SELECT upload_id, row_id, lower(trim(user_name, $white_space)) AS user_name,
           coalesce(trim(study, $white_space), '') AS study,
           coalesce(trim(study_role, $white_space), '') AS study_role,
           list_distinct([nullif(trim(piece, $white_space), '')
                          FOR piece IN string_split(site_access, ',')]) AS names
    FROM import_rows
)
SELECT upload_id, user_name, study, site, count(*) AS row_count, min(row_id) AS first_row_id,
       max(row_id) AS last_row_id, count(DISTINCT study_role) > 1 AS role_conflict
FROM (SELECT *, unnest(CASE WHEN len(names) > 0 THEN names ELSE [''] END) AS site FROM lines)
WHERE user_name <> ''
GROUP BY upload_id, user_name, study, site
HAVING count(*) > 1
