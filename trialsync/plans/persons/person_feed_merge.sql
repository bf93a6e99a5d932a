SELECT *, min(landed_at) OVER (PARTITION BY id) AS first_landed_at
FROM study_persons
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
