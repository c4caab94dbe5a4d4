WITH paid AS (
    SELECT userId, artist, date_trunc('month', min(event_date))::DATE AS month_start
    FROM track_plays
    WHERE level = 'paid' AND userId <> '' AND ts IS NOT NULL
    GROUP BY userId, sessionId, itemInSession, artist, song,
             CASE WHEN sessionId IS NULL OR itemInSession IS NULL THEN ts END
),
valued AS (
    SELECT *,
           count(*) OVER (PARTITION BY month_start) AS all_plays,
           count(*) OVER (PARTITION BY month_start, userId)
               * count(DISTINCT userId) OVER (PARTITION BY month_start) AS parts
    FROM paid
)
SELECT month_start, artist, count(*) AS n_plays, count(DISTINCT userId) AS n_subscribers,
       sum(1 / all_plays) AS pro_rata_share, sum(1 / parts) AS user_centric_share
FROM valued
GROUP BY ALL
