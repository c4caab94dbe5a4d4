SELECT * FROM songs
UNION
SELECT song_id, title, NULL, year, duration
FROM staging_songs
WHERE artist_id IS NULL AND song_id IS NOT NULL
