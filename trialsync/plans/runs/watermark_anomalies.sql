SELECT start_line_id, connector_id, started_at, previous_watermark, watermark,
       CASE WHEN watermark < previous_watermark THEN 'MOVED_BACK'
            WHEN watermark > previous_watermark AND status = 'PARTIAL' THEN 'ADVANCED_ON_PARTIAL'
       END AS finding
FROM (SELECT *, lag(watermark, 1, '2000-01-01T00:00:00.000Z')
                    OVER (PARTITION BY connector_id ORDER BY start_line_id) AS previous_watermark
      FROM $sync_run_audit
      WHERE watermark IS NOT NULL)
WHERE finding IS NOT NULL
