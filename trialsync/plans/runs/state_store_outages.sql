SELECT min(start_line_id) AS start_line_id, connector_id,
       first(started_at ORDER BY start_line_id) AS started_at, count(*) AS run_count,
       sum(rows_saved)::BIGINT AS rows_saved, last(next_start ORDER BY start_line_id) AS recovered_at
FROM (SELECT *, lead(started_at) OVER w AS next_start,
             sum((store_failures = 0)::INTEGER) OVER w AS healthy_runs
      FROM $sync_run_audit
      WINDOW w AS (PARTITION BY connector_id ORDER BY start_line_id))
WHERE store_failures > 0
GROUP BY connector_id, healthy_runs
