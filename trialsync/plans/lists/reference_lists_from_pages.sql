SELECT page_id, record_no, connector_id, feed, extract_id,
       CASE WHEN ends_with(feed, '_user_list') THEN record ->> 'user_name__v'
            ELSE record ->> 'name__v' END AS entry_name,
       record ->> 'user_email__v' AS user_email,
       len(try_cast((record -> '/sites__vr/data') AS JSON[]))::INTEGER AS site_count
FROM $complete_records
JOIN (SELECT connector_id, feed, max(extract_id) AS extract_id
      FROM $extract_completeness WHERE complete GROUP BY ALL) USING (connector_id, feed, extract_id)
WHERE ends_with(feed, '_list')
