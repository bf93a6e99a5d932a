WITH covers AS (
    SELECT site__clin, start_date, end_date
    FROM $current_assignments a JOIN ref_names r ON r.id = a.team_role__v
    WHERE r.name__v IN ('Principal Investigator', 'Deputy Investigator', 'Subinvestigator')
), open_days AS (
    SELECT *, day - (row_number() OVER (PARTITION BY site_id ORDER BY day))::INTEGER AS run
    FROM (SELECT id AS site_id, DATE '2025-01-01' + unnest(range(365))::INTEGER AS day
          FROM sites WHERE source_system = 'ctms' AND status__v = 'active__v')
    ANTI JOIN covers
        ON site__clin = site_id AND day BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
)
SELECT site_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS gap_days
FROM open_days
GROUP BY site_id, run
