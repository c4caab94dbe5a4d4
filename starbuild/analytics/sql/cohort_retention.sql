WITH cohorts AS (
    SELECT userId,
           date_trunc('week', make_timestamp(floor(min(registration))::BIGINT * 1000))::DATE
               AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM log
    WHERE userId <> '' AND registration IS NOT NULL
    GROUP BY userId
)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT userId) AS n_active, n_active / cohort_size AS retention
FROM user_plays JOIN cohorts USING (userId)
WHERE event_date >= cohort_week
GROUP BY cohort_week, week_offset, cohort_size
