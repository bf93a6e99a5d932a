WITH entries AS (
    SELECT connector_id, line_id,
           try_strptime(left(log_line, 23), '%Y-%m-%d %H:%M:%S,%g')::TIMESTAMP AS logged_at,
           substr(log_line, strpos(log_line, '] ') + 2) AS message
    FROM sync_log
    WHERE regexp_matches(log_line,
                         '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} \[(INFO|WARNING|ERROR)\] ')
      AND logged_at IS NOT NULL
), in_runs AS (
    SELECT *, regexp_matches(message, '^(API error|Network error|Session expired)') AS fault,
           max(CASE WHEN message = 'Sync started.' THEN line_id END)
               OVER (PARTITION BY connector_id ORDER BY line_id) AS start_line_id
    FROM entries
    QUALIFY start_line_id IS NOT NULL
)
SELECT start_line_id, connector_id, first(logged_at ORDER BY line_id) AS started_at,
       epoch_ms(last(logged_at ORDER BY line_id)) - epoch_ms(started_at) AS duration_ms,
       coalesce(arg_max(try_cast(regexp_extract(message, '^Saved (\d+) studies to ', 1) AS BIGINT),
                        line_id), 0) AS rows_saved,
       arg_max(substr(message, 19), line_id) FILTER (starts_with(message, 'Watermark stored: '))
           AS watermark,
       count(*) FILTER (starts_with(message, 'State store')) AS store_failures,
       CASE WHEN bool_or(message = 'Sync completed.')
                THEN CASE WHEN bool_or(fault) THEN 'PARTIAL' ELSE 'COMPLETED' END
            WHEN bool_or(fault) THEN 'FAILED'
            WHEN bool_or(message = 'Nothing retrieved.') THEN 'EMPTY'
            ELSE 'UNFINISHED' END AS status
FROM in_runs
GROUP BY start_line_id, connector_id
