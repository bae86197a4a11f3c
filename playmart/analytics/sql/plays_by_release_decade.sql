SELECT
    date_trunc('month', start_time)::DATE AS month,
    decade,
    count(*) AS plays,
    count(DISTINCT song_id) AS songs,
    count(DISTINCT user_id) AS listeners,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM facts
LEFT JOIN (
    SELECT song_id, max(year) // 10 * 10 AS decade FROM song_catalog WHERE year > 0 GROUP BY song_id
) USING (song_id)
WHERE start_time IS NOT NULL
GROUP BY month, decade
