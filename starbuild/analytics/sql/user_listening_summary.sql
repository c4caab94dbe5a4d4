WITH streaks AS (
    SELECT userId AS user_id, count(DISTINCT event_date) AS n
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY userId ORDER BY event_date)::INT AS day_number
        FROM user_plays
    )
    GROUP BY userId, event_date - day_number
),
favourites AS (
    SELECT DISTINCT ON (userId) userId AS user_id, artist AS top_artist
    FROM user_plays WHERE artist <> ''
    GROUP BY userId, artist ORDER BY count(*) DESC, artist
)
SELECT userId AS user_id, count(*) AS n_plays, sum(greatest(length, 0)) AS seconds,
       min(instant) AS first_play, max(instant) AS last_play,
       count(DISTINCT event_date) AS n_days,
       (SELECT max(n) FROM streaks WHERE streaks.user_id = userId) AS longest_streak,
       count(DISTINCT nullif(artist, '')) AS n_artists,
       (SELECT top_artist FROM favourites WHERE favourites.user_id = userId) AS top_artist
FROM user_plays
GROUP BY userId
