WITH contents AS (
    SELECT connector_id, feed, extract_id, sum(len(data_records)) AS records,
           max(list_max([json_extract_string(r, 'modified_date__v') FOR r IN data_records])) AS newest
    FROM $complete_pages
    GROUP BY ALL
)
SELECT connector_id, feed, extract_id, complete, coalesce(records, 0)::BIGINT AS record_count,
       greatest('2000-01-01T00:00:00.000Z',
                max(newest) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           AS watermark_before,
       greatest('2000-01-01T00:00:00.000Z', max(newest) OVER w) AS watermark_after
FROM $extract_completeness LEFT JOIN contents USING (connector_id, feed, extract_id)
WHERE feed IN ('study_changes', 'person_changes')
WINDOW w AS (PARTITION BY connector_id, feed ORDER BY extract_id)
