WITH windows AS (
    SELECT time_bucket(INTERVAL 6 HOUR, instant) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           artist, song
    FROM track_plays
    WHERE ts IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist, song)::INT
           AS position,
       artist, song, count(*) AS n_plays
FROM windows
GROUP BY window_start, artist, song
QUALIFY position <= 3
