WITH homes AS (
    SELECT artist_id,
           min([latitude, longitude]) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180)
               AS home,
           [floor(home[1] / 10)::INT * 10, floor(home[2] / 10)::INT * 10] AS cell
    FROM artists
    GROUP BY artist_id
),
titles AS (SELECT DISTINCT title AS song, cell FROM records JOIN homes USING (artist_id))
SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, n_artists,
       count(song) AS n_plays, count(DISTINCT listener) AS n_listeners
FROM (SELECT cell, count(*) AS n_artists FROM homes GROUP BY cell)
LEFT JOIN (SELECT * FROM plays JOIN titles USING (song)) USING (cell)
GROUP BY ALL
