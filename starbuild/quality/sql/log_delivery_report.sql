WITH sessions AS (
    SELECT min(event_date) AS first_date,
           max(itemInSession) FILTER (itemInSession >= 0) + 1
               - count(DISTINCT itemInSession) FILTER (itemInSession >= 0) AS n_holes
    FROM log
    WHERE sessionId IS NOT NULL
    GROUP BY sessionId
)
SELECT event_date, count(*) AS n_rows,
       count(*) FILTER (file_date > event_date) AS n_late,
       count(*) FILTER (file_date < event_date) AS n_early,
       max(file_date - event_date)::INT AS max_delay,
       (SELECT coalesce(sum(n_holes), 0) FROM sessions WHERE first_date = event_date)::BIGINT
           AS n_lost
FROM log
WHERE ts IS NOT NULL
GROUP BY event_date
