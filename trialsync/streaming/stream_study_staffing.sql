SELECT study__clin, count(*) AS assignment_count,
       count(*) FILTER (state__v = 'active_state__v') AS active_assignments,
       count(DISTINCT site__clin) FILTER (state__v = 'active_state__v') AS staffed_sites
FROM $current_assignments
WHERE study__clin IS NOT NULL
GROUP BY study__clin
