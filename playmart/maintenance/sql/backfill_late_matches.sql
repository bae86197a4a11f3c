SELECT
    make_timestamp(ts // 1000 * 1000000) AS start_time,
    user_id, level, song_id, artist_id, session_id, location, user_agent
FROM lost_plays
JOIN delivered_songs ON artist = artist_name AND song = title
EXCEPT
SELECT * FROM facts
