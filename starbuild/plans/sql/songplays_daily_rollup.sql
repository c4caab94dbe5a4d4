SELECT start_time::DATE AS play_date, song_id, artist_id, level,
       count(*) AS n_rows, count(DISTINCT listener) AS n_listeners
FROM fact
GROUP BY ALL
