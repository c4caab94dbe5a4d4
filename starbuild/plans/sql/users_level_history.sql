WITH moments AS (
    SELECT userId AS user_id, instant, max(level) AS level
    FROM log
    WHERE userId <> '' AND ts IS NOT NULL AND level IN ('free', 'paid')
    GROUP BY ALL
),
changes AS (
    SELECT * FROM moments
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY instant)
)
SELECT user_id, row_number() OVER history::INT AS version, level, instant AS valid_from,
       lead(instant) OVER history AS valid_to, lead(instant) OVER history IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY user_id ORDER BY instant)
