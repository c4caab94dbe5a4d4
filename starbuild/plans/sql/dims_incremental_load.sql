WITH batched AS (SELECT *, date_trunc('month', file_date)::DATE AS batch_month FROM log),
offers (batch_month, table_name, content) AS (
    SELECT batch_month, 'users',
           CASE WHEN page = 'NextSong' AND userId IS NOT NULL
                THEN json_array(userId, firstName, lastName, gender, level) END
    FROM batched
    UNION
    SELECT batch_month, 'time',
           CASE WHEN page = 'NextSong' AND ts IS NOT NULL THEN json_array(start_time) END
    FROM batched
),
batches AS (
    SELECT batch_month, table_name, count(content) AS n_offered,
           count(content) FILTER (batch_month = first_month) AS n_inserted
    FROM (SELECT *, min(batch_month) OVER (PARTITION BY content) AS first_month FROM offers)
    GROUP BY ALL
)
SELECT *, sum(n_inserted) OVER (PARTITION BY table_name ORDER BY batch_month)::BIGINT AS n_total
FROM batches
