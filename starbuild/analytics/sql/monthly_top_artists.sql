WITH pairs AS (
    SELECT year(event_date)::INT AS year, month(event_date)::INT AS month, artist_id, listener
    FROM plays JOIN songs ON song = title
    WHERE ts IS NOT NULL
)
SELECT year, month, artist_id,
       (SELECT min(nullif(name, '')) FROM artists WHERE artists.artist_id = pairs.artist_id)
           AS name,
       rank() OVER (PARTITION BY year, month ORDER BY count(*) DESC)::INT AS rank,
       count(*) AS n_rows,
       count(DISTINCT listener) AS n_listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM pairs
GROUP BY year, month, artist_id
QUALIFY rank <= 10
