WITH gaps AS (
    SELECT *,
           min(ts) OVER (
               PARTITION BY sessionId ORDER BY ts RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ) - ts AS gap
    FROM (SELECT DISTINCT sessionId, ts, artist, song, length FROM plays)
    WHERE sessionId IS NOT NULL AND ts IS NOT NULL
)
SELECT artist, song, count(*) AS n_measured, count(*) FILTER (gap < 500 * length) AS n_skipped,
       n_skipped / n_measured AS skip_rate
FROM gaps
WHERE gap IS NOT NULL AND length > 0 AND artist <> '' AND song <> ''
GROUP BY artist, song
