SELECT
    date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start,
    level,
    count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS plays,
    count(*) FILTER (status >= 400) AS errors,
    sum(if(page = 'NextSong' AND length > 0, length, 0))::DECIMAL(28, 5) AS track_seconds
FROM unique_events
WHERE ts IS NOT NULL
GROUP BY ALL
