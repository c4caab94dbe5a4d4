WITH RECURSIVE total AS (SELECT count(DISTINCT sessionId) AS n FROM session_artists),
occurrences (sessionId, members) AS (
    SELECT sessionId, [artist] FROM session_artists
    UNION ALL
    SELECT sessionId, list_append(members, artist) AS grown
    FROM occurrences JOIN session_artists USING (sessionId)
    WHERE artist > members[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(10, (SELECT n FROM total) / 10000)
)
SELECT members AS artists, len(members)::INT AS set_size, count(*) AS n_sessions,
       count(*) / (SELECT n FROM total) AS support
FROM occurrences
WHERE len(members) > 1
GROUP BY members
