WITH days AS (SELECT file_date AS day, count(*) AS n FROM staging_events GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS file_date FROM days
),
compared AS (
    SELECT file_date,
           coalesce((SELECT n FROM days WHERE day = file_date), 0) AS n_rows,
           (SELECT median(n) FROM days WHERE file_date - day IN (7, 14, 21, 28)) AS usual_rows
    FROM calendar
)
SELECT *,
       CASE
           WHEN n_rows = 0 THEN 'missing'
           WHEN n_rows < usual_rows / 2 THEN 'low'
           WHEN n_rows > usual_rows * 2 THEN 'high'
       END AS alert
FROM compared
