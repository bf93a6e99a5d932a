SELECT record ->> 'id' AS id, record ->> 'name__v' AS name__v, record ->> 'status__v' AS status__v,
       record ->> 'protocol_title__clin' AS protocol_title__clin,
       record ->> 'modified_date__v' AS modified_date__v, page_id
FROM $complete_records
WHERE feed = 'study_changes' AND id <> ''
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY modified_date__v DESC NULLS LAST, page_id DESC, record_no DESC) = 1
