-- The class of a study whose organization names are in the list `organizations`.
CASE
    WHEN organizations IS NULL OR len(organizations) = 0
      OR list_count(organizations) < len(organizations)
      OR trim(array_to_string(organizations, ', '), $white_space) = ''
      OR array_to_string(organizations, ', ') IN ('[]', 'null') THEN ''
    WHEN regexp_matches(lower(array_to_string(organizations, ', ')),
                        'quorvane allocation systems llc|teshmarind') THEN 'IRT study'
    ELSE 'Non IRT study'
END
