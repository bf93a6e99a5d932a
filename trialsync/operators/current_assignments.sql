-- The newest version of each assignment, with its dates where they are valid.
SELECT *,
       CASE WHEN regexp_full_match(start_date__clin, '\d{4}-\d\d-\d\d')
            THEN try_cast(start_date__clin AS DATE) END AS start_date,
       CASE WHEN regexp_full_match(end_date__clin, '\d{4}-\d\d-\d\d')
            THEN try_cast(end_date__clin AS DATE) END AS end_date
FROM study_persons
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
