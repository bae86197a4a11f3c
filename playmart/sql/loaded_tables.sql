-- The size of each non-empty table after one full load of the delivery, in commit order.
WITH events AS (
    SELECT * EXCLUDE (file_path, line_no, j, delivery_date) FROM delivered_events
), songs AS (
    SELECT * EXCLUDE (file_path, modified_at, j) FROM delivered_songs
), stored (step_no, table_name, record) AS (
    SELECT 1, 'staging_events', to_json(events) FROM events
    UNION ALL
    SELECT 2, 'staging_songs', to_json(songs) FROM songs
    UNION ALL
    SELECT 3, 'songplays', to_json(f) FROM delivered_facts f
    UNION ALL
    SELECT DISTINCT 4, 'users', json_array(user_id, first_name, last_name, gender, level)
    FROM events
    WHERE user_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 5, 'songs', json_array(song_id, title, artist_id, year, duration)
    FROM songs
    WHERE song_id IS NOT NULL
    UNION ALL
    SELECT 6, 'artists', json_array(
        artist_id,
        artist_name,
        artist_location,
        nullif(trim(artist_latitude), '')::DECIMAL(18, 5),
        nullif(trim(artist_longitude), '')::DECIMAL(18, 5)
    )
    FROM songs
    WHERE artist_id IS NOT NULL
    GROUP BY artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    UNION ALL
    SELECT DISTINCT 7, 'time', json_array(start_time) FROM events WHERE page = 'NextSong'
)
SELECT step_no, table_name, count(*) AS row_count, count(DISTINCT record) AS distinct_rows
FROM stored
GROUP BY ALL
