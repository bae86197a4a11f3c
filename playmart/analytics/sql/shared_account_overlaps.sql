WITH spans AS (
    SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, min(nullif(location, '')) AS place
    FROM session_events
    GROUP BY user_id, session_id
    HAVING place IS NOT NULL
), checked AS (
    SELECT *, (
        SELECT min(greatest(a.first_ts, b.first_ts))
        FROM spans b
        WHERE b.user_id = a.user_id AND b.place <> a.place
            AND b.first_ts <= a.last_ts AND a.first_ts <= b.last_ts
    ) AS clash_ts
    FROM spans a
)
SELECT
    user_id,
    count(*) AS sessions,
    count(clash_ts) AS clashing_sessions,
    count(DISTINCT place) FILTER (clash_ts IS NOT NULL) AS locations,
    min(clash_ts) AS first_clash_ts
FROM checked
GROUP BY user_id
HAVING clashing_sessions > 0
