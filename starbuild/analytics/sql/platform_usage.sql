SELECT nullif(trim(pieces[1], ' '), '') AS platform, nullif(trim(pieces[2], ' '), '') AS device,
       count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS n_plays,
       count(DISTINCT listener) AS n_users,
       count(*) FILTER (status >= 400) AS n_errors,
       n_errors / n_events AS error_rate
FROM (SELECT *, string_split(regexp_extract(userAgent, '\(([^)]*)\)', 1), ';') AS pieces FROM log)
GROUP BY platform, device
