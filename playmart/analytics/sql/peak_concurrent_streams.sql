WITH spans AS (
    SELECT ts, ts + length::DECIMAL(28, 5) * 1000 AS end_ts
    FROM unique_plays
    WHERE ts IS NOT NULL AND length > 0
), instants AS (
    SELECT instant, starts, count(*) AS running
    FROM (SELECT ts AS instant, count(*) AS starts FROM spans GROUP BY ts)
    JOIN spans ON ts <= instant AND instant < end_ts
    GROUP BY ALL
)
SELECT
    date_trunc('hour', make_timestamp(instant * 1000)) AS hour_start,
    sum(starts)::BIGINT AS plays_started,
    max(running) AS peak_streams,
    first(instant ORDER BY running DESC, instant) AS peak_ts
FROM instants
GROUP BY hour_start
