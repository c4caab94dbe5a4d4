SELECT path, line_no, field, object ->> field AS value
FROM (
    SELECT *, unnest(json_keys(object)) AS field
    FROM (SELECT *, if(try(json_type(body)) = 'OBJECT', body, NULL) AS object FROM log_lines)
)
WHERE value IS NOT NULL
  AND field NOT IN ('artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length',
                    'level', 'location', 'method', 'page', 'registration', 'sessionId', 'song',
                    'status', 'ts', 'userAgent', 'userId')
