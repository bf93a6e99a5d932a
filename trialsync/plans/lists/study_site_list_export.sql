SELECT s.id, s.name__v, count(site) AS site_count,
       coalesce(string_agg(site, '|' ORDER BY site), '') AS site_names
FROM cdms_studies s
LEFT JOIN (SELECT study__v, coalesce(name__v, '') AS site
           FROM sites WHERE source_system = 'cdms' AND status__v = 'active__v') ON study__v = s.id
WHERE s.status__v = 'active__v'
GROUP BY s.id, s.name__v
