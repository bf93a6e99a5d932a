SELECT id, name__v, extract_id, count(*) OVER (PARTITION BY id) - 1 AS skipped_records
FROM $study_sync_from_pages
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_id, page_id, record_no) = 1
