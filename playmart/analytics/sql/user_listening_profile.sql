WITH days AS (
    SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS streak
    FROM (SELECT DISTINCT user_id, start_time::DATE AS day FROM facts WHERE start_time IS NOT NULL)
), streaks AS (
    SELECT user_id, count(*) AS days FROM days GROUP BY user_id, streak
), favourites AS (
    SELECT user_id, artist_id
    FROM facts
    WHERE artist_id IS NOT NULL
    GROUP BY user_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1
)
SELECT
    user_id,
    count(*) AS plays,
    count(DISTINCT song_id) AS songs,
    count(DISTINCT artist_id) AS artists,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (level = 'paid') / count(*) AS paid_share,
    count(DISTINCT start_time::DATE)::INT AS active_days,
    (SELECT coalesce(max(days), 0) FROM streaks WHERE user_id = f.user_id)::INT AS longest_streak,
    (SELECT artist_id FROM favourites WHERE user_id = f.user_id) AS top_artist_id
FROM facts f
WHERE user_id IS NOT NULL
GROUP BY user_id
