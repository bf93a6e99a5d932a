SELECT id, name__v, global_id__sys, modified_date__v, study_class
FROM $classified_studies
WHERE awaits_cdms
