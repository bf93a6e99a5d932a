SELECT feed, fetched_at::DATE AS fetch_date, count(*) AS page_count,
       count(*) FILTER (page_status <> 'OK') AS failed_pages,
       count(*) FILTER (page_status = 'SESSION_EXPIRED') AS expired_pages,
       sum(record_count)::BIGINT AS record_count
FROM $parsed_pages
GROUP BY feed, fetch_date
