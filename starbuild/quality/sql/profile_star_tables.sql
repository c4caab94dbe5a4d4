WITH songplays AS (
    SELECT year, month, user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM fact
),
contents (table_name, content) AS (
    SELECT 'songs', to_json(songs) FROM songs
    UNION ALL SELECT 'artists', to_json(artists) FROM artists
    UNION ALL SELECT 'users', to_json(users) FROM users
    UNION ALL SELECT 'time', to_json(times) FROM times
    UNION ALL SELECT 'songplays', to_json(songplays) FROM songplays
),
cells AS (
    SELECT table_name, column_name,
           CASE WHEN json_type(cell) = 'VARCHAR' THEN cell ->> '$' END AS text,
           CASE WHEN json_type(cell) <> 'VARCHAR' THEN cell::DOUBLE END AS number
    FROM (
        SELECT table_name,
               unnest(json_keys(content)) AS column_name, unnest(content -> '$.*') AS cell
        FROM contents
    )
    WHERE column_name <> 'start_time'
)
SELECT table_name, column_name, count(text) + count(number) AS n_values,
       avg(number) AS mean, stddev_samp(number - centre) AS stddev,
       min(number) AS min_number, max(number) AS max_number,
       min(text) AS min_text, max(text) AS max_text
FROM (SELECT *, avg(number) OVER (PARTITION BY table_name, column_name) AS centre FROM cells)
GROUP BY ALL
