SELECT foreign_key, orphan_value, count(*) AS child_rows
FROM (
    SELECT 'songplays.start_time' AS foreign_key, start_time::VARCHAR AS orphan_value
    FROM delivered_facts ANTI JOIN time_rows USING (start_time)
    UNION ALL
    SELECT 'songplays.user_id', user_id::VARCHAR
    FROM delivered_facts ANTI JOIN user_rows USING (user_id)
    UNION ALL
    SELECT 'songplays.song_id', song_id
    FROM delivered_facts ANTI JOIN song_rows USING (song_id)
    UNION ALL
    SELECT 'songplays.artist_id', artist_id
    FROM delivered_facts ANTI JOIN artist_rows USING (artist_id)
    UNION ALL
    SELECT 'songs.artist_id', artist_id
    FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM delivered_songs)
    ANTI JOIN artist_rows USING (artist_id)
    WHERE song_id IS NOT NULL
)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
