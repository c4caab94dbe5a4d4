WITH started AS (
    SELECT userId AS id, min(ts) AS t1 FROM user_plays WHERE level = 'free' GROUP BY userId
),
viewed AS (
    SELECT *, (SELECT min(ts) FROM log WHERE userId = id AND page = 'Upgrade' AND ts >= t1) AS t2
    FROM started
),
upgraded AS (
    SELECT *,
           (SELECT min(ts) FROM log WHERE userId = id AND page = 'Submit Upgrade' AND ts >= t2)
               AS t3
    FROM viewed
),
downgraded AS (
    SELECT *,
           (SELECT min(ts) FROM log WHERE userId = id AND page = 'Submit Downgrade' AND ts >= t3)
               AS t4
    FROM upgraded
)
SELECT date_trunc('month', make_timestamp(t1 * 1000))::DATE AS start_month,
       count(t1) AS n_free, count(t2) AS n_viewed, count(t3) AS n_upgraded,
       count(t4) AS n_downgraded, n_upgraded / n_free AS conversion,
       median((t3 - t1) / 3600000) AS median_hours
FROM downgraded
GROUP BY start_month
