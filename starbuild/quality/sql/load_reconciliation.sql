WITH ledger (table_name, n_input, n_eligible, n_keyed, n_kept) AS (
    SELECT 'songs', count(*), count(*), count(song_id || artist_id), (SELECT count(*) FROM songs)
    FROM staging_songs
    UNION ALL
    SELECT 'artists', count(*), count(*), count(artist_id), (SELECT count(*) FROM artists)
    FROM staging_songs
    UNION ALL
    SELECT 'users', (SELECT count(*) FROM log), count(*), count(userId),
           (SELECT count(*) FROM users)
    FROM plays
    UNION ALL
    SELECT 'time', (SELECT count(*) FROM log), count(*), count(ts), (SELECT count(*) FROM times)
    FROM plays
)
SELECT table_name, n_input, n_input - n_eligible AS n_not_play, n_eligible - n_keyed AS n_null_key,
       n_keyed - n_kept AS n_repeats, n_kept
FROM ledger
