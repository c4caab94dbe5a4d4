SELECT dayofweek(start_time)::INT + 1 AS weekday, hour(start_time)::INT AS hour, level,
       count(*) AS n_plays, count(DISTINCT listener) AS n_listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM plays
WHERE ts IS NOT NULL
GROUP BY weekday, hour, level
