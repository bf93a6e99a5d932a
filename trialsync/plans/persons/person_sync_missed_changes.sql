SELECT DISTINCT change_id, id, modified_date__v, watermark_before AS watermark,
       CASE WHEN modified_date__v IS NULL THEN 'NO_DATE'
            WHEN modified_date__v = watermark_before THEN 'TIED' ELSE 'LATE' END AS reason,
       change_id IN (SELECT max(change_id) FROM study_persons GROUP BY id) AS is_current
FROM study_persons JOIN $person_sync_daily_polls ON poll_date = landed_at::DATE
WHERE modified_date__v IS NULL OR modified_date__v <= watermark_before
