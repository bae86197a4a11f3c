WITH counts AS (
    SELECT make_timestamp(ts * 1000)::DATE AS day, count(*) AS n
    FROM activity_log
    WHERE ts IS NOT NULL
    GROUP BY day
), days AS (
    SELECT
        event_date,
        coalesce((SELECT n FROM counts WHERE day = event_date), 0) AS events,
        (
            SELECT if(count(*) > 1, median(n), NULL)
            FROM counts
            WHERE event_date - day IN (7, 14, 21, 28)
        ) AS expected_events
    FROM (
        SELECT day::DATE AS event_date
        FROM generate_series(DATE '2019-11-18', DATE '2020-02-23', INTERVAL 1 DAY) AS calendar(day)
    )
)
SELECT *, CASE
    WHEN events = 0 THEN 'missing'
    WHEN expected_events IS NULL THEN 'unknown'
    WHEN events * 2 < expected_events THEN 'low'
    WHEN events > expected_events * 2 THEN 'high'
    ELSE 'normal'
END AS verdict
FROM days
