WITH changes AS (
    SELECT DISTINCT change_id, id, modified_at, landed_at::DATE AS poll_date FROM $timed_changes
), polled AS (
    SELECT *, greatest(TIMESTAMP '2000-01-01',
                       (SELECT max(modified_at) FROM changes e WHERE e.poll_date < c.poll_date))
                  AS watermark
    FROM changes c
)
SELECT change_id, id, poll_date, modified_at <= watermark AS recovered
FROM polled
WHERE modified_at >= watermark - INTERVAL 7 DAY
