WITH best_names AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_name AS name
    FROM staging_songs WHERE artist_name <> ''
    GROUP BY artist_id, name ORDER BY count(*) DESC, name
),
best_locations AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_location AS location
    FROM staging_songs WHERE artist_location <> ''
    GROUP BY artist_id, location ORDER BY count(*) DESC, location
),
best_points AS (
    SELECT DISTINCT ON (artist_id) artist_id,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM staging_songs WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    GROUP BY artist_id, latitude, longitude ORDER BY count(*) DESC, latitude, longitude
),
counts AS (
    SELECT artist_id,
           count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude))
               AS n_versions,
           count(DISTINCT song_id) AS n_songs
    FROM staging_songs WHERE artist_id IS NOT NULL GROUP BY artist_id
)
SELECT artist_id, name, location, latitude, longitude, n_versions, n_songs
FROM counts
LEFT JOIN best_names USING (artist_id)
LEFT JOIN best_locations USING (artist_id)
LEFT JOIN best_points USING (artist_id)
