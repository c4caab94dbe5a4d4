SELECT start_time::DATE AS play_date, level, count(*) AS n_rows, count(song_id) AS n_matched,
       count(DISTINCT song_id) AS n_songs, count(DISTINCT listener) AS n_users
FROM fact
WHERE year = 2024 AND month = 12
GROUP BY ALL
