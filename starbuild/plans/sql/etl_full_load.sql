SELECT 'songs' AS table_name, count(*) AS n_rows FROM file_songs
UNION ALL SELECT 'artists', count(*) FROM file_artists
UNION ALL SELECT 'users', count(*) FROM file_users
UNION ALL SELECT 'time', count(*) FROM file_times
UNION ALL SELECT 'songplays', count(*) FROM file_fact
