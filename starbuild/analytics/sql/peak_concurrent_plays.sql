WITH edges AS (
    SELECT unnest([ts, ts + floor(length)::BIGINT * 1000]) AS ms, unnest([1, -1]) AS step
    FROM plays
    WHERE ts IS NOT NULL AND length >= 1
),
starts AS (
    SELECT ms, sum(step) OVER (ORDER BY ms)::BIGINT AS running FROM edges QUALIFY step = 1
)
SELECT make_timestamp(ms * 1000)::DATE AS play_date, count(*) AS n_started, max(running) AS peak,
       make_timestamp(first(ms ORDER BY running DESC, ms) * 1000) AS peak_at
FROM starts
GROUP BY play_date
