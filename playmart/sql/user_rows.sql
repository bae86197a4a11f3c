-- The user dimension.
SELECT DISTINCT user_id, first_name, last_name, gender, level
FROM activity_log
WHERE user_id IS NOT NULL
