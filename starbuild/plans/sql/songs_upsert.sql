SELECT song_id, title, artist_id, year, duration, file_date AS updated_on,
       bool_and(file_date IS NOT NULL) OVER (PARTITION BY song_id) AS is_new
FROM (SELECT * FROM staging_songs UNION ALL BY NAME SELECT * FROM song_updates)
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY song_id
    ORDER BY file_date DESC NULLS LAST, year DESC NULLS LAST, duration DESC NULLS LAST,
             title DESC NULLS LAST, artist_id DESC
) = 1
