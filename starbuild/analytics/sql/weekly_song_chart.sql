WITH ranked AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, artist, song,
           count(*) AS n_plays, count(DISTINCT listener) AS n_listeners,
           row_number() OVER (PARTITION BY week_start ORDER BY n_plays DESC, artist, song)::INT
               AS position
    FROM track_plays
    WHERE ts IS NOT NULL
    GROUP BY week_start, artist, song
)
SELECT this.week_start, this.position, this.artist, this.song, this.n_plays, this.n_listeners,
       earlier.position AS previous_position
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON (earlier.week_start + 7, earlier.artist, earlier.song)
        = (this.week_start, this.artist, this.song)
WHERE this.position <= 20
