WITH heard AS (SELECT *, count(*) OVER (PARTITION BY artist) AS n FROM session_artists),
pairs AS (
    SELECT a.artist, b.artist AS other_artist, count(*) AS n_shared,
           n_shared / (a.n + b.n - n_shared) AS similarity
    FROM heard AS a JOIN heard AS b ON a.sessionId = b.sessionId AND a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.n, b.n
    HAVING n_shared >= 2
)
SELECT artist,
       row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, other_artist)::INT
           AS position,
       other_artist, n_shared, similarity
FROM pairs
QUALIFY position <= 5
