WITH runs AS (SELECT *, file_date < DATE '2025-02-01' AS is_first FROM fact),
stored (table_name, is_first, year, month) AS (
    SELECT 'songplays', is_first, year, month FROM runs
    UNION ALL
    SELECT 'time', is_first, year, month
    FROM runs WHERE ts IS NOT NULL GROUP BY is_first, year, month, start_time
    UNION ALL
    SELECT 'users', is_first, NULL, NULL
    FROM runs WHERE userId IS NOT NULL GROUP BY is_first, userId, firstName, lastName, gender, level
)
SELECT table_name, year, month,
       count(*) FILTER (is_first) AS n_before, count(*) FILTER (NOT is_first) AS n_after
FROM stored
GROUP BY ALL
