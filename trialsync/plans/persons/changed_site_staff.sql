-- The current assignments that a first person sync takes.
SELECT *
FROM $site_staff_changes
WHERE change_id IN (SELECT max(change_id) FROM study_persons GROUP BY id)
  AND modified_date__v > '2000-01-01T00:00:00.000Z'
