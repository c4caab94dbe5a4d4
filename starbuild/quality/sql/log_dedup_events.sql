SELECT sessionId AS session_id, itemInSession AS item_in_session, userId AS user_id,
       ts, page, song, file_date,
       CASE WHEN sessionId IS NULL OR itemInSession IS NULL THEN 1 ELSE count(*) OVER copies END
           AS n_copies
FROM log
WINDOW copies AS (PARTITION BY sessionId, itemInSession, userId)
QUALIFY sessionId IS NULL OR itemInSession IS NULL
    OR row_number() OVER (
        copies ORDER BY file_date, ts NULLS LAST, page NULLS LAST, song NULLS LAST
    ) = 1
