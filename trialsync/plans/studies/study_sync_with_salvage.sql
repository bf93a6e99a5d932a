SELECT *, page_id NOT IN (SELECT page_id FROM $complete_pages) AS salvaged
FROM $landed_studies
WHERE NOT salvaged OR page_id IN (SELECT page_id FROM $page_chain_walk WHERE usable)
