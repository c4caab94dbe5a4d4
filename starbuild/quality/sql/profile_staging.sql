WITH contents (dataset, content) AS (
    SELECT 'songs', to_json(staging_songs) FROM staging_songs
    UNION ALL SELECT 'events', to_json(staging_events) FROM staging_events
    UNION ALL SELECT 'plays', to_json(staging_events) FROM staging_events WHERE page = 'NextSong'
),
cells AS (
    SELECT dataset, column_name,
           CASE WHEN json_type(cell) = 'VARCHAR' THEN cell ->> '$' END AS text,
           CASE WHEN json_type(cell) <> 'VARCHAR' THEN cell::DOUBLE END AS number
    FROM (
        SELECT dataset, unnest(json_keys(content)) AS column_name, unnest(content -> '$.*') AS cell
        FROM contents
    )
    WHERE column_name <> 'file_date'
)
SELECT dataset, column_name, count(text) + count(number) AS n_values,
       avg(number) AS mean, stddev_samp(number - centre) AS stddev,
       min(number) AS min_number, max(number) AS max_number,
       min(text) AS min_text, max(text) AS max_text
FROM (SELECT *, avg(number) OVER (PARTITION BY dataset, column_name) AS centre FROM cells)
GROUP BY ALL
