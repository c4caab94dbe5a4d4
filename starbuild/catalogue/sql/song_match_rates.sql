WITH answers AS (
    SELECT file_date,
           EXISTS (FROM records WHERE title = song) AS by_title,
           EXISTS (FROM records WHERE title = song AND artist_name = artist) AS by_artist,
           EXISTS (
               FROM records WHERE title = song AND artist_name = artist AND duration = length
           ) AS by_length,
           EXISTS (
               FROM records
               WHERE regexp_extract_all(lower(title), '[^ ]+')
                       = regexp_extract_all(lower(song), '[^ ]+')
                 AND regexp_extract_all(lower(artist_name), '[^ ]+')
                       = regexp_extract_all(lower(artist), '[^ ]+')
           ) AS folded
    FROM plays
)
SELECT file_date, count(*) AS n_plays,
       count(*) FILTER (by_title) AS n_title,
       count(*) FILTER (by_artist) AS n_title_artist,
       count(*) FILTER (by_length) AS n_title_artist_length,
       count(*) FILTER (folded) AS n_folded,
       n_title / n_plays AS match_rate
FROM answers
GROUP BY file_date
