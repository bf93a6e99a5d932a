SELECT source_system, coalesce(user_name__v, '') AS user_name__v,
       coalesce(user_email__v, '') AS user_email__v
FROM user_accounts
WHERE source_system IN ('ctms', 'cdms')
