SELECT row_number() OVER (ORDER BY start_time)::INT AS position, *
FROM times
QUALIFY position <= 5
