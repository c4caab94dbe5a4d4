SELECT song_id, count(song) AS n_plays,
       row_number() OVER popularity AS position,
       sum(count(song)) OVER popularity / nullif(sum(count(song)) OVER (), 0) AS cumulative_share
FROM (SELECT DISTINCT song_id, title, artist_name FROM records)
LEFT JOIN plays ON song = title AND artist = artist_name
GROUP BY song_id
WINDOW popularity AS (ORDER BY count(song) DESC, song_id)
