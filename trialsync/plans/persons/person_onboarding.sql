WITH lines AS (
    SELECT id, trim(user_name, $white_space) AS user_name, trim(study, $white_space) AS study,
           trim(site_access, $white_space) AS site_access
    FROM $person_import_template
), studies AS (
    SELECT id, trim(name__v, $white_space) AS study
    FROM cdms_studies
    WHERE status__v = 'active__v' AND study <> ''
), live_sites AS (
    SELECT study, trim(name__v, $white_space) AS site
    FROM sites JOIN studies ON studies.id = study__v
    WHERE source_system = 'cdms' AND status__v = 'active__v'
), wrong_sites AS (
    SELECT id
    FROM (SELECT id, study, trim(unnest(string_split(site_access, ',')), $white_space) AS site
          FROM lines)
    ANTI JOIN live_sites USING (study, site)
    WHERE site <> ''
), coded AS (
    SELECT lines.*,
           CASE WHEN study NOT IN (SELECT study FROM studies) THEN 'STUDY'
                WHEN id IN (SELECT id FROM wrong_sites) THEN 'SITE'
                ELSE coalesce(presence, 'OK') END AS code
    FROM lines LEFT JOIN $user_roster_presence USING (user_name)
)
SELECT *,
       (CASE WHEN code = 'OK'
             THEN (row_number() OVER (PARTITION BY study, code ORDER BY id) + 499) // 500
        END)::INTEGER AS batch_no
FROM coded
