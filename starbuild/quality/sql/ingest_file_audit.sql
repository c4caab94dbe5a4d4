SELECT feed, regexp_extract(path, '^(.*)/', 1) AS folder, selected,
       count(DISTINCT path) AS n_files,
       count(*) AS n_lines,
       count(*) FILTER (verdict = 'blank') AS n_blank,
       count(*) FILTER (verdict = 'malformed') AS n_malformed,
       count(*) FILTER (verdict = 'mistyped') AS n_mistyped,
       count(*) FILTER (verdict = 'good') AS n_good
FROM judged_lines
GROUP BY ALL
