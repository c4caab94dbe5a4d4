WITH sightings AS (
    SELECT field,
           CASE
               WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
               WHEN json_kind = 'VARCHAR' THEN 'string'
               ELSE lower(json_kind)
           END AS kind,
           try_cast(regexp_extract(parse_filename(path), '^\d{4}-\d\d-\d\d') AS DATE) AS day
    FROM line_fields
    WHERE feed = 'log_data'
)
SELECT field, kind, count(*) AS n_lines, min(day) AS first_day, max(day) AS last_day,
       CASE
           WHEN field IN ('itemInSession', 'length', 'registration', 'sessionId', 'status', 'ts')
               THEN kind IN ('null', 'number')
           WHEN field IN ('artist', 'auth', 'firstName', 'gender', 'lastName', 'level', 'location',
                          'method', 'page', 'song', 'userAgent', 'userId')
               THEN kind IN ('null', 'string')
           ELSE false
       END AS expected
FROM sightings
GROUP BY field, kind
