SELECT date_trunc('hour', instant) AS hour_start, level,
       count(*) FILTER (on_time) AS n_plays,
       coalesce(sum(length) FILTER (on_time AND length > 0), 0) AS seconds,
       count(*) FILTER (NOT on_time) AS n_rejected
FROM (SELECT *, file_date - event_date BETWEEN 0 AND 2 AS on_time FROM plays WHERE ts IS NOT NULL)
GROUP BY ALL
