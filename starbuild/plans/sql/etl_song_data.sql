SELECT 'songs' AS table_name, * FROM file_songs
UNION ALL BY NAME
SELECT 'artists' AS table_name, * FROM file_artists
