-- The rows of the person feed whose modification time is valid.
SELECT *, try_cast(left(modified_date__v, 23) AS TIMESTAMP) AS modified_at
FROM study_persons
WHERE regexp_full_match(modified_date__v, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z')
  AND modified_at IS NOT NULL
