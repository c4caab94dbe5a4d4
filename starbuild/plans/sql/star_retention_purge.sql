WITH marked AS (SELECT *, coalesce(start_time >= TIMESTAMP '2024-12-15', true) AS stays FROM fact),
stored (table_name, year, month, stays) AS (
    SELECT 'songplays', year, month, stays FROM marked
    UNION ALL
    SELECT 'time', year, month, start_time >= TIMESTAMP '2024-12-15' FROM times
    UNION ALL
    SELECT 'users', NULL, NULL, user_id IN (SELECT userId FROM marked WHERE stays) FROM users
)
SELECT table_name, year, month, count(*) AS n_before, count(*) FILTER (stays) AS n_after
FROM stored
GROUP BY ALL
