-- Every change of external site staff once, with the names that its ids stand for.
SELECT *, $mapped_role AS study_role
FROM (SELECT DISTINCT p.*, kind.name__v AS person_type, role.name__v AS team_role,
             country.name__v AS country, study.name__v AS study, study.status__v AS study_status,
             site.name__v AS site
      FROM study_persons p
      JOIN ref_names kind ON kind.id = p.person_type__c
      JOIN ref_names role ON role.id = p.team_role__v
      LEFT JOIN ref_names country ON country.id = p.study_country__clin
      LEFT JOIN ctms_studies study ON study.id = p.study__clin
      LEFT JOIN sites site ON site.id = p.site__clin)
WHERE study_role <> '' AND person_type <> 'Internal' AND previous_study_state__c = 'active__c'
