-- Whether the errors in the parsed body `doc` name an expired session, under any status.
coalesce(list_contains(
    [json_extract_string(e, 'type') FOR e IN try_cast((doc -> 'errors') AS JSON[])],
    'INVALID_SESSION_ID'), false)
