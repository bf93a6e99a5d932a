-- The classified study records of all pages, whatever became of their extract.
SELECT page_id, record_no, extract_id, record ->> 'id' AS id, record ->> 'name__v' AS name__v,
       record ->> 'modified_date__v' AS modified_date__v, $class_of_organizations AS study_class
FROM (SELECT *,
             [json_extract_string(o, '/organization__vr.name__v')
              FOR o IN try_cast((record -> '/organization_names/data') AS JSON[])
              IF list_contains(json_keys(o), 'organization__vr.name__v')] AS organizations
      FROM (SELECT page_id, extract_id, unnest(data_records) AS record,
                   generate_subscripts(data_records, 1)::INTEGER AS record_no
            FROM $parsed_pages WHERE feed = 'study_changes'))
WHERE json_type(record) = 'OBJECT'
