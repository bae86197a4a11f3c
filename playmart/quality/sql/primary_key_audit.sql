SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'users' AS table_name, user_id::VARCHAR AS key_value FROM user_rows
    UNION ALL
    SELECT 'songs', song_id FROM song_rows
    UNION ALL
    SELECT 'artists', artist_id FROM artist_rows
    UNION ALL
    SELECT 'time', start_time::VARCHAR FROM time_rows
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
