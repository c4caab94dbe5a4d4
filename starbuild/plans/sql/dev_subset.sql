SELECT 'log_data' AS feed, sessionId AS session_id, itemInSession AS item_in_session,
       NULL AS song_id, song AS title
FROM log
WHERE sessionId % 20 = 0
UNION ALL
SELECT 'song_data', NULL, NULL, song_id, title
FROM staging_songs
WHERE title IN (SELECT song FROM plays WHERE sessionId % 20 = 0)
