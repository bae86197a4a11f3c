WITH seen AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST, last_name DESC NULLS LAST,
            first_name DESC NULLS LAST, gender DESC NULLS LAST
    ) AS age
    FROM (
        SELECT user_id, first_name, last_name, gender, level, ts, true AS known FROM activity_log
        UNION ALL
        SELECT user_id, first_name, last_name, gender, level, ts, false FROM delivered_events
    )
    WHERE user_id IS NOT NULL
), earlier AS (
    SELECT user_id, arg_min(json_array(first_name, last_name, gender, level), age) AS profile
    FROM seen
    WHERE known
    GROUP BY user_id
)
SELECT
    user_id, first_name, last_name, gender, level, ts AS last_ts,
    CASE
        WHEN profile IS NULL THEN 'inserted'
        WHEN profile = json_array(first_name, last_name, gender, level) THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM seen
LEFT JOIN earlier USING (user_id)
WHERE age = 1
