WITH ctms AS (
    SELECT trim(name__v, $white_space) AS study, count(*) AS records,
           count(*) FILTER (status__v = 'active__v') > 0 AS active
    FROM ctms_studies GROUP BY study
), cdms AS (
    SELECT trim(name__v, $white_space) AS study, count(*) AS records,
           count(*) FILTER (status__v = 'active__v') > 0 AS active
    FROM cdms_studies GROUP BY study
)
SELECT study, coalesce(ctms.records, 0) AS ctms_records, coalesce(cdms.records, 0) AS cdms_records,
       CASE WHEN cdms.records IS NULL THEN 'CTMS_ONLY' WHEN ctms.records IS NULL THEN 'CDMS_ONLY'
            WHEN ctms.active <> cdms.active THEN 'STATUS_DIFFERS' ELSE 'MATCHED' END AS finding
FROM ctms FULL JOIN cdms USING (study)
WHERE study <> ''
