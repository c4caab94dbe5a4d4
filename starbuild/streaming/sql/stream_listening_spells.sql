WITH gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS gap FROM user_plays),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY userId ORDER BY ts) AS spell
    FROM gaps
)
SELECT userId AS user_id, min(instant) AS first_play, max(instant) AS last_play,
       count(*) AS n_plays, sum(greatest(length, 0)) AS seconds
FROM numbered
GROUP BY userId, spell
