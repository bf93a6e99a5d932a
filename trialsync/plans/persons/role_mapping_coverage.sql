SELECT team_role, $mapped_role AS study_role, count(*) AS assignment_count,
       count(DISTINCT nullif(lower(trim(email__clin, $white_space)), '')) AS person_count,
       count(DISTINCT study__clin) AS study_count,
       count(*) / (SELECT count(DISTINCT id) FROM study_persons) AS assignment_share
FROM (SELECT a.*, coalesce(r.name__v, '') AS team_role
      FROM $current_assignments a LEFT JOIN ref_names r ON r.id = a.team_role__v)
GROUP BY team_role
