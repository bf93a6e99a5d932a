WITH entries AS (
    SELECT DISTINCT connector_id, feed, extract_id AS held_by,
           trim(CASE WHEN ends_with(feed, '_user_list') THEN record ->> 'user_name__v'
                     ELSE record ->> 'name__v' END, $white_space) AS entry_name
    FROM $complete_records
    WHERE entry_name <> ''
), steps AS (
    SELECT connector_id, feed, extract_id,
           lag(extract_id) OVER (PARTITION BY connector_id, feed ORDER BY extract_id)
               AS previous_extract_id
    FROM $extract_completeness
    WHERE complete AND ends_with(feed, '_list')
    QUALIFY previous_extract_id IS NOT NULL
), later AS (
    SELECT connector_id, feed, extract_id, entry_name, previous_extract_id
    FROM steps JOIN entries USING (connector_id, feed) WHERE held_by = extract_id
), earlier AS (
    SELECT connector_id, feed, extract_id, entry_name, previous_extract_id
    FROM steps JOIN entries USING (connector_id, feed) WHERE held_by = previous_extract_id
)
SELECT *, 'ADDED' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'REMOVED' FROM (FROM earlier EXCEPT FROM later)
