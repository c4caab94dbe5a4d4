WITH asked AS (SELECT DISTINCT userId AS user_id FROM erasure_requests WHERE userId <> '')
SELECT 'users' AS table_name, * FROM users ANTI JOIN asked USING (user_id)
UNION ALL BY NAME
SELECT 'songplays' AS table_name, level, start_time, song_id, artist_id,
       user_id, session_id, location, user_agent
FROM fact ANTI JOIN asked USING (user_id)
UNION ALL BY NAME
SELECT 'songplays' AS table_name, level, start_time, song_id, artist_id
FROM fact SEMI JOIN asked USING (user_id)
