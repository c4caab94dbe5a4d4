WITH
-- The staged log with its times spelled out. Integer division cuts toward zero.
log AS (
    SELECT *,
           make_timestamp(ts * 1000) AS instant,
           make_timestamp(ts * 1000)::DATE AS event_date,
           make_timestamp(ts // 1000 * 1000000) AS start_time,
           nullif(userId, '') AS listener
    FROM staging_events
),
plays AS (SELECT * FROM log WHERE page = 'NextSong'),
user_plays AS (SELECT * FROM plays WHERE userId <> '' AND ts IS NOT NULL),
track_plays AS (SELECT * FROM plays WHERE artist <> '' AND song <> ''),
session_tracks AS (
    SELECT DISTINCT sessionId, itemInSession, artist, song
    FROM track_plays
    WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL
),
session_artists AS (
    SELECT DISTINCT sessionId, artist FROM plays WHERE sessionId IS NOT NULL AND artist <> ''
),

-- The star schema of the staging tables.
records AS (SELECT * FROM staging_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM records),
artists (artist_id, name, location, latitude, longitude) AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM staging_songs
    WHERE artist_id IS NOT NULL
),
users (user_id, first_name, last_name, gender, level) AS (
    SELECT DISTINCT userId, firstName, lastName, gender, level FROM plays WHERE userId IS NOT NULL
),
times (start_time, hour, day, week, month, year, weekday) AS (
    SELECT t, hour(t)::INT, day(t)::INT, week(t)::INT, month(t)::INT, year(t)::INT,
           dayofweek(t)::INT + 1
    FROM (SELECT DISTINCT start_time AS t FROM plays WHERE ts IS NOT NULL)
),
fact AS (
    SELECT plays.*, songs.* RENAME (year AS release_year),
           year(start_time)::INT AS year, month(start_time)::INT AS month,
           userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
           userAgent AS user_agent
    FROM plays LEFT JOIN songs ON song = title
),

-- The archived JSON lines, judged by the kinds of values in their numeric fields.
raw_lines AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS object
    FROM (
        SELECT 'song_data' AS feed, path, body,
               regexp_full_match(path, 'song_data(/[^/]*){4}') AS selected,
               ['year', 'num_songs'] AS whole_fields,
               ['artist_latitude', 'artist_longitude', 'duration'] AS real_fields
        FROM song_files
        UNION ALL
        SELECT 'log_data', path, body,
               regexp_full_match(path, 'log_data(/[^/]*){3}\.json'),
               ['itemInSession', 'sessionId', 'status', 'ts'],
               ['length', 'registration']
        FROM log_lines
    )
),
judged_lines AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(body, '[ \t]*') THEN 'blank'
               WHEN object IS NULL THEN 'malformed'
               WHEN list_bool_or([
                   json_type(object, f) <> 'NULL'
                   AND (json_type(object, f) NOT IN ('BIGINT', 'UBIGINT')
                        OR try_cast(object ->> f AS BIGINT) IS NULL)
                   FOR f IN whole_fields
               ]) OR list_bool_or([
                   json_type(object, f) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                   FOR f IN real_fields
               ]) THEN 'mistyped'
               ELSE 'good'
           END AS verdict
    FROM raw_lines
),
line_fields AS (
    SELECT feed, path, field, json_type(object, field) AS json_kind
    FROM (SELECT feed, path, object, unnest(json_keys(object)) AS field FROM raw_lines)
),
file_records AS (
    SELECT path, unnest(from_json(object, '{
        "song_id": "VARCHAR", "title": "VARCHAR", "artist_id": "VARCHAR", "artist_name": "VARCHAR",
        "artist_location": "VARCHAR", "artist_latitude": "DOUBLE", "artist_longitude": "DOUBLE",
        "duration": "DOUBLE", "year": "BIGINT", "num_songs": "BIGINT"}'))
    FROM judged_lines
    WHERE feed = 'song_data' AND selected AND verdict = 'good'
),
file_log AS (
    SELECT path, selected, unnest(from_json(object, '{
        "artist": "VARCHAR", "auth": "VARCHAR", "firstName": "VARCHAR", "gender": "VARCHAR",
        "itemInSession": "BIGINT", "lastName": "VARCHAR", "length": "DOUBLE", "level": "VARCHAR",
        "location": "VARCHAR", "method": "VARCHAR", "page": "VARCHAR", "registration": "DOUBLE",
        "sessionId": "BIGINT", "song": "VARCHAR", "status": "BIGINT", "ts": "BIGINT",
        "userAgent": "VARCHAR", "userId": "VARCHAR"}'))
    FROM judged_lines
    WHERE feed = 'log_data' AND verdict = 'good'
),

-- The star schema of the archived files.
file_plays AS (
    SELECT *, make_timestamp(ts // 1000 * 1000000) AS start_time,
           year(start_time)::INT AS year, month(start_time)::INT AS month
    FROM file_log
    WHERE selected AND page = 'NextSong'
),
file_songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration
    FROM file_records
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
),
file_artists (artist_id, name, location, latitude, longitude) AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM file_records
    WHERE artist_id IS NOT NULL
),
file_users (user_id, first_name, last_name, gender, level) AS (
    SELECT DISTINCT userId, firstName, lastName, gender, level
    FROM file_plays
    WHERE userId IS NOT NULL
),
file_times AS (SELECT DISTINCT start_time, year, month FROM file_plays WHERE ts IS NOT NULL),
file_fact AS (
    SELECT file_plays.*, song_id, artist_id FROM file_plays LEFT JOIN file_songs ON song = title
)
