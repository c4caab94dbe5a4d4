WITH RECURSIVE aliases AS (
    SELECT DISTINCT artist_id, regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g') AS name
    FROM staging_songs
    WHERE artist_id <> ''
),
reachable (artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM aliases
    UNION
    SELECT reachable.artist_id, far.artist_id
    FROM reachable
    JOIN aliases AS near ON near.artist_id = other_id
    JOIN aliases AS far ON far.name = near.name AND near.name <> ''
)
SELECT artist_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY artist_id
