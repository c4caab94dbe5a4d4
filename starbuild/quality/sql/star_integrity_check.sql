WITH keys AS (
    SELECT 'songs' AS dimension, song_id AS key, count(*) AS n FROM songs GROUP BY song_id
    UNION ALL SELECT 'artists', artist_id, count(*) FROM artists GROUP BY artist_id
    UNION ALL SELECT 'users', user_id, count(*) FROM users GROUP BY user_id
    UNION ALL SELECT 'time', start_time::VARCHAR, count(*) FROM times GROUP BY start_time
),
links AS (
    SELECT *
    FROM (
        SELECT unnest(['songs', 'artists', 'users', 'time']) AS dimension,
               unnest([song_id, artist_id, user_id, start_time::VARCHAR]) AS key
        FROM fact
    )
    LEFT JOIN keys USING (dimension, key)
),
unused AS (SELECT * FROM keys ANTI JOIN links USING (dimension, key))
SELECT name AS dimension,
       (SELECT count(*) FROM keys WHERE dimension = name) AS n_keys,
       (SELECT count(*) FROM keys WHERE dimension = name AND n > 1) AS n_repeated_keys,
       (SELECT count(*) FROM unused WHERE dimension = name) AS n_unused_keys,
       (SELECT count(*) FROM links WHERE dimension = name AND key IS NULL) AS n_null_refs,
       (SELECT count(key) FROM links WHERE dimension = name AND n IS NULL) AS n_orphan_refs,
       (SELECT coalesce(sum(n), 0) FROM links WHERE dimension = name)::BIGINT AS n_joined
FROM unnest(['songs', 'artists', 'users', 'time']) AS dimensions (name)
