SELECT 'songplays' AS table_name, year, month,
       count(*) AS n_rows, count(DISTINCT userId) AS n_users, count(song_id) AS n_matched
FROM file_fact
GROUP BY year, month
UNION ALL
SELECT 'time', year, month, count(*), NULL, NULL FROM file_times GROUP BY year, month
UNION ALL
SELECT 'users', NULL, NULL, count(*), count(DISTINCT user_id), NULL
FROM file_users
HAVING count(*) > 0
