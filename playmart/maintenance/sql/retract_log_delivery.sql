WITH events AS (
    SELECT *, starts_with(file_path, 'log_data/2020/02/2020-02-29') AS withdrawn
    FROM delivered_events
), fact AS (
    SELECT
        row_number() OVER (
            ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
                song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST,
                location NULLS FIRST, user_agent NULLS FIRST
        ) - 1 AS songplay_id,
        start_time, user_id, level, song_id, bool_and(withdrawn) AS gone
    FROM events JOIN song_catalog ON artist = artist_name AND song = title
    WHERE page = 'NextSong'
    GROUP BY start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
)
SELECT 'songplays' AS table_name, songplay_id, start_time, user_id, level, song_id
FROM fact WHERE gone
UNION ALL
SELECT 'users', NULL, NULL, user_id, level, NULL FROM events WHERE user_id IS NOT NULL
GROUP BY user_id, first_name, last_name, gender, level HAVING bool_and(withdrawn)
UNION ALL
SELECT 'time', NULL, start_time, NULL, NULL, NULL FROM events WHERE page = 'NextSong'
GROUP BY start_time HAVING bool_and(withdrawn)
