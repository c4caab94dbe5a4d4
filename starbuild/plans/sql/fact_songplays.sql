-- Without songplay_id, whose values are free as long as they are unique.
SELECT start_time, year, month, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM fact
