WITH updated AS (SELECT * FROM staging_songs UNION ALL BY NAME SELECT * FROM song_updates),
new_songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration
    FROM updated
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
),
new_artists AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM updated
    WHERE artist_id IS NOT NULL
),
old_fact AS (
    SELECT start_time, userId, level, song_id, artist_id, sessionId, location, userAgent FROM fact
),
new_fact AS (
    SELECT start_time, userId, level, song_id, artist_id, sessionId, location, userAgent
    FROM plays LEFT JOIN new_songs ON song = title
)
SELECT 'songs' AS table_name,
       (SELECT count(*) FROM songs) AS n_before,
       (SELECT count(*) FROM new_songs) AS n_after,
       (SELECT count(*) FROM (FROM songs EXCEPT ALL FROM new_songs)) AS n_removed,
       (SELECT count(*) FROM (FROM new_songs EXCEPT ALL FROM songs)) AS n_added
UNION ALL
SELECT 'artists',
       (SELECT count(*) FROM artists),
       (SELECT count(*) FROM new_artists),
       (SELECT count(*) FROM (FROM artists EXCEPT ALL FROM new_artists)),
       (SELECT count(*) FROM (FROM new_artists EXCEPT ALL FROM artists))
UNION ALL
SELECT 'songplays',
       (SELECT count(*) FROM old_fact),
       (SELECT count(*) FROM new_fact),
       (SELECT count(*) FROM (FROM old_fact EXCEPT ALL FROM new_fact)),
       (SELECT count(*) FROM (FROM new_fact EXCEPT ALL FROM old_fact))
