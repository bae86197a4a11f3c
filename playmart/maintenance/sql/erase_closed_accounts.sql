SELECT
    user_id,
    min(ts) FILTER (page = 'Close Account') AS closed_ts,
    count(*) AS events_deleted,
    (SELECT count(*) FROM facts WHERE user_id = e.user_id) AS songplays_deleted,
    (SELECT count(*) FROM user_rows WHERE user_id = e.user_id) AS users_deleted,
    0::BIGINT AS rows_left
FROM activity_log e
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING bool_or(page = 'Close Account')
