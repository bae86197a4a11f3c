WITH events AS (
    SELECT * FROM unique_events WHERE user_id IS NOT NULL AND ts >= 946684800000
), step_1 AS (
    SELECT *, min(if(page = 'NextSong' AND level = 'free', ts, NULL)) OVER per_user AS free_ts
    FROM events WINDOW per_user AS (PARTITION BY user_id)
), step_2 AS (
    SELECT *, min(if(page = 'Upgrade' AND ts > free_ts, ts, NULL))
        OVER (PARTITION BY user_id) AS offer_ts
    FROM step_1
), step_3 AS (
    SELECT *, min(if(page = 'Submit Upgrade' AND ts > offer_ts, ts, NULL))
        OVER (PARTITION BY user_id) AS upgrade_ts
    FROM step_2
)
SELECT
    user_id, free_ts, offer_ts, upgrade_ts,
    min(ts) FILTER (page = 'NextSong' AND level = 'paid' AND ts > upgrade_ts) AS paid_ts,
    list_count([free_ts, offer_ts, upgrade_ts, paid_ts])::INT AS steps_reached,
    count(*) FILTER (page = 'NextSong' AND level = 'free' AND coalesce(ts < upgrade_ts, true))
        AS free_plays
FROM step_3
WHERE free_ts IS NOT NULL
GROUP BY user_id, free_ts, offer_ts, upgrade_ts
