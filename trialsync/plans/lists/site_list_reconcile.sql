WITH studies AS (
    SELECT source_system, id AS study__v, trim(name__v, $white_space) AS study
    FROM (SELECT 'ctms' AS source_system, id, name__v, status__v FROM ctms_studies
          UNION ALL SELECT 'cdms', id, name__v, status__v FROM cdms_studies)
    WHERE status__v = 'active__v' AND study <> ''
    QUALIFY count(DISTINCT source_system) OVER (PARTITION BY study) = 2
)
SELECT study, trim(name__v, $white_space) AS site,
       min(source_system) FILTER (status__v = 'active__v') AS active_in,
       CASE WHEN count(DISTINCT source_system) = 2 THEN 'INACTIVE' ELSE 'ABSENT' END AS other_side
FROM sites JOIN studies USING (source_system, study__v)
WHERE site <> ''
GROUP BY study, site
HAVING count(DISTINCT source_system) FILTER (status__v = 'active__v') = 1
