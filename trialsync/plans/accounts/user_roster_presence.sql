SELECT coalesce(trim(user_name__v, $white_space), '') AS user_name,
       count(*) FILTER (source_system = 'cdms') AS cdms_accounts,
       count(*) FILTER (source_system = 'ctms') AS ctms_accounts,
       CASE WHEN count(DISTINCT source_system) = 2 THEN 'BOTH' ELSE upper(min(source_system)) END
           AS presence,
       count(DISTINCT nullif(lower(trim(user_email__v, $white_space)), '')) AS distinct_emails
FROM user_accounts
WHERE source_system IN ('ctms', 'cdms')
GROUP BY user_name
