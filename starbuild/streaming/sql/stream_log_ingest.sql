SELECT path,
       count(*) FILTER (verdict = 'good') AS n_good,
       count(*) FILTER (verdict = 'good' AND (object ->> 'page') = 'NextSong') AS n_plays,
       count(*) FILTER (verdict <> 'good') AS n_bad,
       max(try_cast(object ->> 'ts' AS BIGINT)) FILTER (verdict = 'good') AS max_ts
FROM judged_lines
WHERE feed = 'log_data' AND selected AND verdict <> 'blank'
GROUP BY path
