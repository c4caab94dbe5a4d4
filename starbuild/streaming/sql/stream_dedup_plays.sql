SELECT DISTINCT sessionId AS session_id, itemInSession AS item_in_session, ts, userId AS user_id,
       artist, song
FROM plays
