WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS play, regexp_extract_all(lower(song), '[^ ]+') AS words
    FROM plays
),
candidates AS (
    SELECT *, regexp_extract_all(lower(title), '[^ ]+') AS words FROM records WHERE words <> []
),
pairs AS (
    SELECT *,
           CASE
               WHEN song_id IS NULL THEN 'none'
               WHEN regexp_extract_all(lower(artist_name), '[^ ]+')
                   = regexp_extract_all(lower(artist), '[^ ]+') THEN 'title_artist'
               ELSE 'title'
           END AS match_kind
    FROM numbered LEFT JOIN candidates USING (words)
)
SELECT sessionId AS session_id, itemInSession AS item_in_session, ts, song,
       song_id, artist_id, match_kind
FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY play
    ORDER BY match_kind DESC, abs(duration - length) NULLS LAST, song_id, artist_id
) = 1
