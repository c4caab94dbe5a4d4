SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
       min(instant) OVER account AS first_seen, instant AS last_seen,
       count(*) OVER account AS n_plays
FROM user_plays
WINDOW account AS (PARTITION BY userId)
QUALIFY row_number() OVER (
    account ORDER BY ts DESC, level DESC NULLS LAST, lastName DESC NULLS LAST,
                     firstName DESC NULLS LAST, gender DESC NULLS LAST
) = 1
