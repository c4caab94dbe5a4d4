SELECT sessionId AS session_id, min(listener) AS user_id, count(DISTINCT listener) AS n_users,
       min(instant) AS started_at, max(instant) AS ended_at,
       count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_plays,
       first(page ORDER BY ts, itemInSession NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, itemInSession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM log
WHERE sessionId IS NOT NULL AND ts IS NOT NULL
GROUP BY sessionId
