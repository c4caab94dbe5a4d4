WITH repairs AS (
    SELECT title, song_id, artist_id
    FROM song_updates
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY file_date, song_id, artist_id) = 1
)
SELECT session_id, item_in_session, start_time, song,
       coalesce(fact.song_id, repairs.song_id) AS song_id,
       coalesce(fact.artist_id, repairs.artist_id) AS artist_id,
       fact.song_id IS NULL AND repairs.song_id IS NOT NULL AS backfilled
FROM fact LEFT JOIN repairs ON song = repairs.title
