SELECT
    dayofweek(start_time)::INT AS weekday,
    hour(start_time)::INT AS hour,
    level,
    count(*) AS plays,
    count(DISTINCT user_id) AS listeners,
    count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM facts
WHERE start_time IS NOT NULL
GROUP BY weekday, hour, level
