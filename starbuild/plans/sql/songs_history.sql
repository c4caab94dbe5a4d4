WITH daily AS (
    SELECT song_id, title, artist_id, year, duration, file_date
    FROM (SELECT * FROM staging_songs UNION ALL BY NAME SELECT * FROM song_updates)
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id, file_date
        ORDER BY year DESC NULLS LAST, duration DESC NULLS LAST, title DESC NULLS LAST,
                 artist_id DESC
    ) = 1
),
compared AS (
    SELECT *,
           CASE WHEN row_number() OVER days > 1 THEN concat_ws(
               ',',
               CASE WHEN title IS DISTINCT FROM lag(title) OVER days THEN 'title' END,
               CASE WHEN artist_id IS DISTINCT FROM lag(artist_id) OVER days THEN 'artist_id' END,
               CASE WHEN year IS DISTINCT FROM lag(year) OVER days THEN 'year' END,
               CASE WHEN duration IS DISTINCT FROM lag(duration) OVER days THEN 'duration' END
           ) END AS changed
    FROM daily
    WINDOW days AS (PARTITION BY song_id ORDER BY file_date NULLS FIRST)
)
SELECT song_id, (row_number() OVER days)::INT AS version, title, artist_id, year, duration, changed,
       file_date AS valid_from, lead(file_date) OVER days AS valid_to,
       valid_to IS NULL AS is_current
FROM compared
WHERE changed IS DISTINCT FROM ''
WINDOW days AS (PARTITION BY song_id ORDER BY file_date NULLS FIRST)
