WITH active AS (
    SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (
        SELECT DISTINCT user_id, make_timestamp(ts * 1000)::DATE AS day
        FROM activity_log
        WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
    )
)
SELECT
    play_date,
    count(DISTINCT user_id) FILTER (day = play_date) AS listeners_1d,
    count(DISTINCT user_id) FILTER (day > play_date - 7) AS listeners_7d,
    count(DISTINCT user_id) AS listeners_28d,
    count(DISTINCT user_id) FILTER (first_day = play_date) AS new_listeners
FROM (SELECT DISTINCT day AS play_date FROM active)
JOIN active ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
