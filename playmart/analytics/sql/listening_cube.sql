SELECT
    grouping(month, level, location)::INT AS rolled_up,
    month, level, location,
    count(*) AS plays,
    count(DISTINCT user_id) AS listeners,
    count(DISTINCT song_id) AS songs
FROM (SELECT *, date_trunc('month', start_time)::DATE AS month FROM facts)
GROUP BY CUBE (month, level, location)
HAVING count(*) > 0
