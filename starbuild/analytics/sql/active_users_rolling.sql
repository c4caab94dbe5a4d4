WITH visits AS (
    SELECT DISTINCT userId, event_date, min(event_date) OVER (PARTITION BY userId) AS first_date
    FROM user_plays
)
SELECT activity_date,
       count(DISTINCT userId) FILTER (event_date = activity_date) AS users_1d,
       count(DISTINCT userId) FILTER (event_date > activity_date - 7) AS users_7d,
       count(DISTINCT userId) AS users_28d,
       count(DISTINCT userId) FILTER (first_date = activity_date) AS new_users,
       users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT event_date AS activity_date FROM visits)
JOIN visits ON event_date BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
