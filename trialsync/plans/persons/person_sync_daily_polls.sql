WITH changes AS (
    SELECT DISTINCT change_id, modified_date__v, landed_at::DATE AS day FROM study_persons
), polls AS (
    SELECT day AS poll_date,
           greatest('2000-01-01T00:00:00.000Z',
                    (SELECT max(modified_date__v) FROM changes c WHERE c.day < d.day))
               AS watermark_before
    FROM (SELECT DISTINCT day FROM changes) d
)
SELECT poll_date, watermark_before,
       greatest(watermark_before, max(modified_date__v)) AS watermark_after,
       count(*) FILTER (day = poll_date) AS landed_changes,
       count(*) FILTER (modified_date__v > watermark_before) AS taken_changes
FROM polls JOIN changes ON day <= poll_date
GROUP BY poll_date, watermark_before
