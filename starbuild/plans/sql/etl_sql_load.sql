WITH loads AS (SELECT *, file_date < DATE '2025-01-01' AS is_first FROM plays),
stored (table_name, is_first, content) AS (
    SELECT 'dim_song', true, json_array(song_id, title, artist_id, year, duration)
    FROM staging_songs WHERE song_id IS NOT NULL
    UNION
    SELECT 'dim_artist', true, json_array(artist_id, name, location, latitude, longitude)
    FROM artists
    UNION
    SELECT 'dim_user', is_first, json_array(userId, firstName, lastName, gender, level)
    FROM loads WHERE userId IS NOT NULL
    UNION
    SELECT 'dim_time', is_first, json_array(start_time) FROM loads WHERE ts IS NOT NULL
    UNION
    SELECT 'fact_songplay', is_first,
           json_array(start_time, userId, level, song_id, artist_id, sessionId, location, userAgent)
    FROM loads JOIN staging_songs ON song = title AND artist = artist_name
)
SELECT table_name, count(content) AS n_rows, count(DISTINCT content) AS n_distinct
FROM unnest(['dim_song', 'dim_artist', 'dim_user', 'dim_time', 'fact_songplay']) AS t (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY ALL
