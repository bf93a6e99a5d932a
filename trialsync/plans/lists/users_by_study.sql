WITH users AS (
    SELECT page_id, record_no, record ->> 'user_name__v' AS user_name__v,
           record ->> 'user_email__v' AS user_email__v, record ->> 'study_name' AS study_name
    FROM (SELECT page_id, unnest(user_records) AS record,
                 generate_subscripts(user_records, 1)::INTEGER AS record_no
          FROM $complete_pages WHERE feed = 'cdms_study_users')
    WHERE json_type(record) = 'OBJECT'
)
SELECT '' AS study_filter, * FROM users
UNION ALL
SELECT study_name, * FROM users
WHERE study_name = (SELECT study_name FROM users WHERE study_name <> ''
                    GROUP BY study_name ORDER BY count(*) DESC, study_name LIMIT 1)
