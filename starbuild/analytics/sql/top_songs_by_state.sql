WITH located AS (
    SELECT artist, song,
           list_distinct([
               nullif(trim(piece, ' '), '')
               FOR piece IN string_split(regexp_extract(location, ',([^,]*)$', 1), '-')
           ]) AS states
    FROM track_plays
)
SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, artist, song)::INT AS position,
       artist, song, count(*) AS n_plays,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM (SELECT artist, song, unnest(if(len(states) > 0, states, [NULL])) AS state FROM located)
GROUP BY state, artist, song
QUALIFY position <= 5
