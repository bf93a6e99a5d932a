WITH links AS (
    SELECT id, study__clin,
           unnest(['person_type__c', 'team_role__v', 'study_country__clin', 'study__clin',
                   'site__clin']) AS field_name,
           unnest([person_type__c, team_role__v, study_country__clin, study__clin, site__clin])
               AS field_value,
           unnest(['pick', 'pick', 'pick', 'study', 'site']) AS kind
    FROM $current_assignments
), targets AS (
    SELECT 'pick' AS kind, id, NULL AS study__v FROM ref_names
    UNION ALL SELECT 'study', id, NULL FROM ctms_studies
    UNION ALL SELECT 'site', id, study__v FROM sites
)
SELECT links.id, field_name, field_value,
       CASE WHEN field_value IS NULL THEN 'NULL'
            WHEN targets.id IS NULL THEN 'UNKNOWN'
            WHEN study__v <> study__clin THEN 'OTHER_STUDY' END AS problem
FROM links LEFT JOIN targets ON targets.kind = links.kind AND targets.id = field_value
WHERE problem IS NOT NULL
