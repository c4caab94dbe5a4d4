SELECT year, month,
       count(*) FILTER (file_date < DATE '2025-01-01') AS n_before, count(*) AS n_after
FROM fact
WHERE file_date < DATE '2025-01-01' OR (year = 2024 AND month = 12)
GROUP BY ALL
