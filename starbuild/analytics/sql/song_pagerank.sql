WITH RECURSIVE steps AS (SELECT *, [artist, song] AS track FROM session_tracks),
tracks AS (SELECT track, count(*) OVER () AS n FROM steps GROUP BY track),
edges AS (
    SELECT a.track, b.track AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.track) AS part
    FROM steps AS a JOIN steps AS b
        ON a.sessionId = b.sessionId AND a.itemInSession + 1 = b.itemInSession
    WHERE a.track <> b.track
    GROUP BY a.track, b.track
),
scores (iteration, track, score) AS (
    SELECT 0, track, 1 / n FROM tracks
    UNION ALL (
        WITH sent AS (
            SELECT target, sum(score * coalesce(part, 1)) AS amount
            FROM scores LEFT JOIN edges USING (track)
            GROUP BY target
        )
        SELECT iteration + 1, track,
               0.15 / n + 0.85 * coalesce(amount, 0)
                   + 0.85 * coalesce((SELECT amount FROM sent WHERE target IS NULL), 0) / n
        FROM scores JOIN tracks USING (track) LEFT JOIN sent ON target = track
        WHERE iteration < 10
    )
)
SELECT track[1] AS artist, track[2] AS song, score FROM scores WHERE iteration = 10
