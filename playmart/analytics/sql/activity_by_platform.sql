SELECT
    nullif(trim(split_part(agent, '/', 1), ' '), '') AS client,
    nullif(trim(regexp_extract(agent, '\(([^;)]*)', 1), ' '), '') AS platform,
    count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS plays,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (status >= 400) / count(*) AS error_rate
FROM (SELECT *, replace(user_agent, '"', '') AS agent FROM unique_events)
GROUP BY ALL
