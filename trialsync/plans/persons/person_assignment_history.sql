WITH versions AS (
    SELECT *, row_number() OVER w = 1
              OR team_role__v IS DISTINCT FROM lag(team_role__v) OVER w
              OR site__clin IS DISTINCT FROM lag(site__clin) OVER w
              OR state__v IS DISTINCT FROM lag(state__v) OVER w AS starts
    FROM (SELECT DISTINCT * FROM study_persons)
    WINDOW w AS (PARTITION BY id ORDER BY change_id)
), periods AS (
    SELECT id, period_no, team_role__v, site__clin, state__v,
           first(modified_date__v ORDER BY change_id) AS valid_from, count(*) AS versions
    FROM (SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY id ORDER BY change_id))::INTEGER
                        AS period_no
          FROM versions)
    GROUP BY ALL
)
SELECT id, period_no, team_role__v, site__clin, state__v, valid_from,
       lead(valid_from) OVER w AS valid_to, versions, lead(period_no) OVER w IS NULL AS is_current
FROM periods
WINDOW w AS (PARTITION BY id ORDER BY period_no)
