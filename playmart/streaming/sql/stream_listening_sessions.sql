WITH moments AS (
    SELECT
        user_id,
        ts,
        count(*) AS events,
        count(*) FILTER (page = 'NextSong') AS plays,
        ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS after_pause
    FROM unique_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, ts
)
SELECT
    user_id,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    sum(events)::BIGINT AS events,
    sum(plays)::BIGINT AS plays
FROM (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM moments
)
GROUP BY user_id, visit
