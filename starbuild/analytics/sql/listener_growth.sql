WITH weeks AS (
    SELECT DISTINCT userId, date_trunc('week', event_date)::DATE AS week_start FROM user_plays
),
visits AS (
    SELECT week_start,
           week_start = min(week_start) OVER (PARTITION BY userId) AS is_new,
           EXISTS (
               FROM weeks AS w WHERE w.userId = now.userId AND w.week_start = now.week_start - 7
           ) AS stayed
    FROM weeks AS now
),
counts AS (
    SELECT week_start, count(*) AS n_active, count(*) FILTER (is_new) AS n_new,
           count(*) FILTER (stayed) AS n_retained,
           count(*) FILTER (NOT is_new AND NOT stayed) AS n_returned
    FROM visits
    GROUP BY ALL
    UNION
    SELECT week_start + 7, 0, 0, 0, 0
    FROM weeks
    WHERE week_start + 7 NOT IN (SELECT week_start FROM weeks)
      AND week_start < (SELECT max(week_start) FROM weeks)
)
SELECT *,
       (SELECT count(*) FROM weeks WHERE weeks.week_start = counts.week_start - 7) - n_retained
           AS n_lapsed
FROM counts
