SELECT *
FROM $landed_studies
WHERE page_id IN (SELECT page_id FROM $complete_pages)
