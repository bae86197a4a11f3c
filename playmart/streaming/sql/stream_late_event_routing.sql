WITH cutoffs AS (
    SELECT delivery_date, max(max(ts)) OVER (
        ORDER BY delivery_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - 86400000 AS cutoff_ts
    FROM delivered_events
    WHERE delivery_date IS NOT NULL
    GROUP BY delivery_date
)
SELECT
    delivery_date,
    CASE WHEN ts IS NULL THEN 'undated' WHEN ts < cutoff_ts THEN 'late' ELSE 'on_time' END AS route,
    cutoff_ts,
    count(*) AS records,
    min(ts) AS min_ts,
    max(ts) AS max_ts
FROM delivered_events
JOIN cutoffs USING (delivery_date)
GROUP BY ALL
