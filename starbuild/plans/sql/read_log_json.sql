SELECT * EXCLUDE (selected)
FROM file_log
WHERE selected OR regexp_full_match(path, 'log_data/[^/]*\.json')
