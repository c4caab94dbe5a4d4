SELECT session_id, user_id, level, start_time,
       hour(start_time)::INT AS hour, dayofweek(start_time)::INT + 1 AS weekday,
       song_id, title, release_year, duration,
       (SELECT min(name) FROM artists WHERE artists.artist_id = fact.artist_id) AS artist_name,
       (SELECT min(last_name) FROM users WHERE users.user_id = fact.user_id) AS last_name,
       (SELECT min(users.gender) FROM users WHERE users.user_id = fact.user_id) AS gender
FROM fact
