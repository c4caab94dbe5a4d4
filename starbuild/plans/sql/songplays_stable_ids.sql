SELECT row_number() OVER (
           ORDER BY ts NULLS FIRST, session_id NULLS FIRST, item_in_session NULLS FIRST,
                    user_id NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST
       ) AS songplay_id,
       ts, session_id, item_in_session, user_id, song_id, artist_id
FROM fact
