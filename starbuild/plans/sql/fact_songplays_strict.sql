SELECT DISTINCT start_time, userId AS user_id, level, song_id, artist_id,
       sessionId AS session_id, location, userAgent AS user_agent
FROM plays JOIN staging_songs ON song = title AND artist = artist_name
