WITH unmatched AS (
    SELECT artist, song, count(*) AS n_plays
    FROM track_plays ANTI JOIN records ON title = song
    GROUP BY ALL
),
-- levenshtein counts bytes, so the code points of each pair are first given one byte each.
pairs AS (
    SELECT artist, song, title, song_id,
           array_to_string(list_distinct(string_split(song || title, '')), '') AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM unmatched JOIN records ON artist = artist_name
    WHERE abs(length(song) - length(title)) <= 2
),
nearest AS (
    SELECT artist, song, title AS suggested_title, song_id AS suggested_song_id,
           levenshtein(translate(song, alphabet, bytes), translate(title, alphabet, bytes))::INT
               AS distance
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, title, song_id) = 1
)
SELECT * FROM unmatched LEFT JOIN nearest USING (artist, song)
