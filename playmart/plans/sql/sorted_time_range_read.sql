SELECT
    year, month, day, hour, week,
    count(*) AS active_seconds,
    min(start_time) AS first_time,
    max(start_time) AS last_time
FROM time_rows
WHERE start_time >= '2019-12-28' AND start_time < '2020-01-04'
GROUP BY ALL
