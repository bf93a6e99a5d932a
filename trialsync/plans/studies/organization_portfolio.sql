WITH partnerships AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS partners
    FROM (SELECT DISTINCT id, status__v, trim(unnest(organizations), $white_space) AS organization
          FROM $classified_studies)
    WHERE organization <> ''
)
SELECT organization, count(*) AS study_count,
       count(*) FILTER (status__v = 'active__v') AS active_study_count,
       count(*) FILTER (partners = 1) AS sole_partner_count,
       regexp_matches(lower(organization), 'quorvane allocation systems llc|teshmarind')
           AS is_irt_partner
FROM partnerships
GROUP BY organization
