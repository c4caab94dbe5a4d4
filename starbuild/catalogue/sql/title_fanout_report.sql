SELECT *, n_plays * (n_songs - 1) AS extra_rows
FROM (
    SELECT title, count(*) AS n_songs, count(DISTINCT artist_id) AS n_artists,
           (SELECT count(*) FROM plays WHERE song = title) AS n_plays
    FROM songs
    GROUP BY title
    HAVING count(title) > 1
)
