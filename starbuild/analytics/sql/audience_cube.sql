SELECT grouping(month_start, level, gender)::INT AS rolled_up, month_start, level, gender,
       count(*) AS n_plays, count(DISTINCT listener) AS n_listeners,
       count(DISTINCT sessionId) AS n_sessions, sum(greatest(length, 0)) / 3600 AS hours
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start FROM plays)
GROUP BY CUBE (month_start, level, gender)
HAVING n_plays > 0
