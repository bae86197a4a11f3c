WITH moments AS (
    SELECT user_id, ts, max(level) AS level
    FROM activity_log e
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND e.level IS NOT NULL
    GROUP BY user_id, ts
), changes AS (
    SELECT * FROM moments
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT
    user_id,
    (row_number() OVER in_order)::INT AS version,
    level,
    ts AS valid_from,
    lead(ts) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY user_id ORDER BY ts)
