WITH agreed (table_name, column_names) AS (
    VALUES ('songs', ['song_id', 'title', 'artist_id', 'year', 'duration']),
           ('artists', ['artist_id', 'name', 'location', 'latitude', 'longitude']),
           ('users', ['user_id', 'first_name', 'last_name', 'gender', 'level']),
           ('time', ['start_time', 'hour', 'day', 'week', 'month', 'year', 'weekday']),
           ('songplays', ['songplay_id', 'start_time', 'year', 'month', 'user_id', 'level',
                          'song_id', 'artist_id', 'session_id', 'location', 'user_agent'])
),
songplays AS (
    SELECT * RENAME (userId AS user_id, sessionId AS session_id, userAgent AS user_agent)
    FROM file_fact
),
contents (table_name, content) AS (
    SELECT 'songs', to_json(file_songs) FROM file_songs
    UNION ALL SELECT 'artists', to_json(file_artists) FROM file_artists
    UNION ALL SELECT 'users', to_json(file_users) FROM file_users
    UNION ALL SELECT 'songplays', to_json(songplays) FROM songplays
)
SELECT table_name, column_name,
       CASE
           WHEN column_name = 'start_time' THEN 'timestamp'
           WHEN column_name IN ('duration', 'latitude', 'longitude') THEN 'double'
           WHEN column_name IN ('songplay_id', 'session_id') THEN 'bigint'
           WHEN column_name = 'year' AND table_name = 'songs' THEN 'bigint'
           WHEN column_name IN ('year', 'month') OR table_name = 'time' THEN 'int'
           ELSE 'string'
       END AS data_type,
       CASE
           WHEN column_name = 'year' THEN 1
           WHEN column_name = 'month' OR (column_name = 'artist_id' AND table_name = 'songs') THEN 2
       END AS partition_level,
       count(*) FILTER (json_type(content, column_name) = 'NULL') AS n_null
FROM (SELECT table_name, unnest(column_names) AS column_name FROM agreed)
LEFT JOIN contents USING (table_name)
GROUP BY table_name, column_name
