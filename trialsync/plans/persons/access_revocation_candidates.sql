SELECT lower(trim(email__clin, $white_space)) AS user_name, study__clin,
       count(*) AS assignment_count, max(end_date) AS last_end_date
FROM $current_assignments
WHERE user_name <> '' AND study__clin IS NOT NULL
  AND user_name IN (SELECT lower(trim(user_name__v, $white_space))
                    FROM user_accounts WHERE source_system = 'cdms')
GROUP BY user_name, study__clin
HAVING bool_and(coalesce(state__v = 'inactive_state__v' OR end_date < DATE '2026-01-01', false))
