SELECT
    start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
    min(modified_at) AS song_arrived_at
FROM delivered_events
JOIN delivered_songs ON artist = artist_name AND song = title
WHERE page = 'NextSong' AND modified_at <= start_time + INTERVAL 7 DAYS
GROUP BY ALL
