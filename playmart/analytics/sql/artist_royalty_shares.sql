WITH paid AS (
    SELECT
        date_trunc('month', start_time)::DATE AS month,
        user_id,
        artist_id,
        count(*) OVER (PARTITION BY month, user_id) AS own_plays,
        count(*) OVER (PARTITION BY month) AS all_plays,
        count(DISTINCT user_id) OVER (PARTITION BY month) AS all_listeners
    FROM facts
    WHERE level = 'paid'
        AND start_time IS NOT NULL AND user_id IS NOT NULL AND artist_id IS NOT NULL
)
SELECT
    month,
    artist_id,
    count(*) AS plays,
    count(DISTINCT user_id) AS listeners,
    sum(1 / all_plays) AS pro_rata_share,
    sum(1 / own_plays / all_listeners) AS user_centric_share
FROM paid
GROUP BY ALL
