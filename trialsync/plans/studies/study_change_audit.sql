WITH versions AS (
    SELECT page_id, record_no, id, modified_date__v, record,
           lag(record) OVER (PARTITION BY id
                             ORDER BY modified_date__v NULLS FIRST, page_id, record_no) AS previous
    FROM (SELECT studies.*, json_merge_patch(record, json_object('study_class', study_class)) AS record
          FROM $study_sync_from_pages studies JOIN $complete_records USING (page_id, record_no))
    WHERE id <> ''
), compared AS (
    SELECT replace(column_name, 'organization_names', 'study_class') AS field_name
    FROM (DESCRIBE ctms_studies)
    WHERE column_name NOT IN ('id', 'modified_date__v')
)
SELECT page_id, record_no, field_name, id, modified_date__v,
       previous ->> 'modified_date__v' AS previous_modified_date,
       previous ->> field_name AS old_value, record ->> field_name AS new_value
FROM versions, compared
WHERE previous IS NOT NULL AND old_value IS DISTINCT FROM new_value
