SELECT sessionId AS session_id, itemInSession AS item_in_session, ts, userId AS user_id, file_date,
       concat_ws(
           ',',
           CASE WHEN sessionId IS NULL OR itemInSession IS NULL THEN 'no_key' END,
           CASE WHEN page IS NULL THEN 'no_page' END,
           CASE WHEN ts IS NULL OR ts < registration OR event_date > file_date THEN 'bad_time' END,
           CASE WHEN level IS NULL OR level NOT IN ('free', 'paid') THEN 'bad_level' END,
           CASE WHEN page = 'NextSong' AND listener IS NULL THEN 'no_user' END,
           CASE WHEN page = 'NextSong' AND '' IN (coalesce(song, ''), coalesce(artist, ''))
                THEN 'no_song' END,
           CASE WHEN page = 'NextSong' AND coalesce(length, 0) <= 0 THEN 'bad_length' END
       ) AS reasons
FROM log
WHERE reasons <> ''
