-- Without the file counts, which depend on the number of tasks.
SELECT year, month, count(*) AS n_rows, count(song_id) AS n_matched FROM fact GROUP BY ALL
