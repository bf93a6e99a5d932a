-- The response `body` as JSON if it is one whole object, else null.
CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END
