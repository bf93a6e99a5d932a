SELECT 'ctms' AS source_system, coalesce(name__v, '') AS name__v
FROM ctms_studies WHERE status__v = 'active__v'
UNION ALL
SELECT 'cdms', coalesce(name__v, '') FROM cdms_studies WHERE status__v = 'active__v'
