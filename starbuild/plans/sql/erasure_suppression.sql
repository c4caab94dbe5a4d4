WITH asked AS (SELECT DISTINCT userId AS user_id FROM erasure_requests WHERE userId <> ''),
stored AS (
    SELECT 'users' AS table_name, NULL::INT AS year, NULL::INT AS month, user_id
    FROM users ANTI JOIN asked USING (user_id)
    UNION ALL
    SELECT 'songplays', year, month, user_id FROM fact ANTI JOIN asked USING (user_id)
    UNION ALL
    SELECT 'songplays', year, month, NULL FROM fact SEMI JOIN asked USING (user_id)
)
SELECT table_name, year, month, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(*) - count(user_id) AS n_anonymous
FROM stored
GROUP BY ALL
