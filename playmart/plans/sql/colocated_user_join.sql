SELECT
    user_id,
    count(DISTINCT f) AS fact_rows,
    count(DISTINCT u) AS user_rows,
    count(*) AS joined_rows,
    count(*) FILTER (f.level = u.level) AS same_level_rows
FROM facts f
JOIN user_rows u USING (user_id)
GROUP BY user_id
