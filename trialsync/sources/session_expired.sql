-- Whether `http_status` and the parsed body `doc` tell of an expired session.
coalesce(http_status = 401 AND $reports_expired_session, false)
