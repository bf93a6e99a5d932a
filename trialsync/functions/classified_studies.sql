-- All CTMS studies with their class, and whether they await a CDMS counterpart.
SELECT *,
       $class_of_organizations AS study_class,
       NOT connect_to_vault_cdms__v AND state__v = 'active_state__v' AND external_id__v IS NULL
           AND milestone_master_set__v IN ('OOW000000004010', 'OOW000000000201', 'OOW000000004001')
           AS awaits_cdms
FROM (SELECT *, [o.name__v FOR o IN organization_names.data] AS organizations FROM ctms_studies)
