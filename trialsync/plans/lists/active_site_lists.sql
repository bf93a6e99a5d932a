SELECT source_system, coalesce(name__v, '') AS name__v
FROM sites
WHERE source_system IN ('ctms', 'cdms') AND status__v = 'active__v'
