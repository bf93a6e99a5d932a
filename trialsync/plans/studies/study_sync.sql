SELECT id, name__v, global_id__sys, protocol_title__clin, modified_date__v, study_class,
       max(modified_date__v) OVER () AS new_watermark
FROM $classified_studies
WHERE awaits_cdms AND modified_date__v > '2000-01-01T00:00:00.000Z'
