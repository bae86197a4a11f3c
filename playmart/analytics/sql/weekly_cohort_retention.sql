WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT
            user_id,
            date_trunc('week', make_timestamp(floor(min(registration))::BIGINT * 1000))::DATE
                AS cohort_week
        FROM activity_log
        WHERE user_id IS NOT NULL AND registration BETWEEN 0 AND 4e12
        GROUP BY user_id
    )
)
SELECT
    cohort_week,
    ((make_timestamp(ts * 1000)::DATE - cohort_week) // 7)::INT AS weeks_since,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    active_users / cohort_size AS retention
FROM activity_log
JOIN cohorts USING (user_id)
WHERE page = 'NextSong' AND make_timestamp(ts * 1000) >= cohort_week
GROUP BY cohort_week, weeks_since, cohort_size
